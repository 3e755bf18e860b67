"""The bookstore's SQL functions, registered in a session for use from SQL.

``avg_price_by_genre(genre_id)`` is a scalar function (mean book price of a genre to two
decimals, NULL for a genre without prices); ``top_n_books_by_genre(genre_id, n)`` is a table
function (the n best-selling books of a genre by units sold, unsold books counting zero, ties
by book id). Both read the ``books`` and ``book_sales`` views, which :func:`register` creates
over the given data folder unless asked not to.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from plinth.sources.tables import read_table

# Mean of a decimal(10,2) price to two decimals, halves away from zero, in whole cents.
MEAN_PRICE = """CAST(sign(sum(price)) * ((2 * abs(CAST(sum(price) * 100 AS DECIMAL(38,0))) + count(price))
  div nullif(2 * count(price), 0)) / 100 AS DECIMAL(10,2))"""

AVG_PRICE_BY_GENRE = f"""
CREATE OR REPLACE TEMPORARY FUNCTION avg_price_by_genre(p_genre_id BIGINT) RETURNS DECIMAL(10,2)
RETURN (SELECT {MEAN_PRICE} FROM books WHERE genre_id = p_genre_id)
"""

TOP_N_BOOKS_BY_GENRE = """
CREATE OR REPLACE TEMPORARY FUNCTION top_n_books_by_genre(p_genre_id BIGINT, p_top_n INT)
RETURNS TABLE (rank INT, book_id BIGINT, title STRING, author_id BIGINT, total_sales BIGINT)
RETURN SELECT CAST(rn AS INT), book_id, title, author_id, total_sales FROM (
  SELECT b.book_id, b.title, b.author_id, CAST(coalesce(s.total, 0) AS BIGINT) AS total_sales,
         row_number() OVER (ORDER BY coalesce(s.total, 0) DESC, b.book_id) AS rn
  FROM books b
  LEFT JOIN (SELECT book_id, sum(quantity) AS total FROM book_sales GROUP BY book_id) s
    ON s.book_id = b.book_id
  WHERE b.genre_id = p_genre_id)
WHERE rn <= p_top_n
"""


def register(spark: SparkSession, data_dir: str | None = None) -> None:
    """Create the two functions; with ``data_dir``, first expose its tables as views."""
    if data_dir is not None:
        for name in ("books", "book_sales"):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
    spark.sql(AVG_PRICE_BY_GENRE)
    spark.sql(TOP_N_BOOKS_BY_GENRE)
