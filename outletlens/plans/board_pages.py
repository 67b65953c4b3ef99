"""Pages of the notice board, found through an index instead of by counting the posts before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.operators.ordering import assign_positions
from outletlens.sources.tables import read_table
from outletlens.sources.warehouse import run_dir

PAGE_SIZE = 15


def page_index(messages: DataFrame, replies: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """A row for each page, newest posts first: which ids it holds, the number of its first post counted from the oldest, and replies."""
    placed = assign_positions(messages.select("id"), [F.desc("id")], start=0).withColumn("page", F.floor(F.col("position") / size) + 1)
    answers = replies.groupBy(F.col("message_id").alias("id")).agg(F.count("*").alias("replies"))
    pages = placed.join(answers, "id", "left").groupBy("page").agg(
        F.count("*").alias("posts"), F.max("id").alias("newest_id"), F.min("id").alias("oldest_id"), F.min("position").alias("before"),
        F.coalesce(F.sum("replies"), F.lit(0)).alias("replies"))
    return pages.select("page", "posts", "newest_id", "oldest_id", (messages.agg(F.count("*")).scalar() - F.col("before")).alias("first_number"), "replies")


def posts_of_page(messages: DataFrame, index: DataFrame, page: int) -> DataFrame:
    """The posts of one page with their numbers. Only files that hold ids of the page are read, however deep it lies."""
    found = index.filter(F.col("page") == page).first()
    if found is None:
        return messages.limit(0).withColumn("number", F.lit(None).cast("bigint"))
    posts = messages.filter(F.col("id").between(found.oldest_id, found.newest_id)).orderBy(F.desc("id")).limit(found.posts)
    return assign_positions(posts, [F.desc("id")], name="below", start=0).withColumn("number", found.first_number - F.col("below")).drop("below")


def board_page_index(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the index of all pages (see :func:`page_index`) and read it back."""
    index = page_index(read_table(spark, root, "board_messages"), read_table(spark, root, "board_replies"))
    path = target or run_dir(spark, "board_page_index")
    index.repartitionByRange("page").sortWithinPartitions("page").write.parquet(path)
    return spark.read.schema(index.schema).parquet(path)


BOARD_PAGE_INDEX = f"""WITH placed AS (SELECT id, (row_number() OVER (ORDER BY id DESC) - 1) // {PAGE_SIZE} + 1 AS page FROM board_messages)
SELECT page, count(*) AS posts, max(id) AS newest_id, min(id) AS oldest_id,
  (SELECT count(*) FROM placed q WHERE q.page >= p.page) AS first_number,
  CAST(sum((SELECT count(*) FROM board_replies r WHERE r.message_id = p.id)) AS BIGINT) AS replies
FROM placed p GROUP BY page"""
