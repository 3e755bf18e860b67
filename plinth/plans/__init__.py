"""Jobs: each reads named tables from a data folder, composes operators and returns a
DataFrame. Parameters have the defaults the jobs are normally run with."""
