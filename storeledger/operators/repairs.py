"""Mending misspelled statuses and categories.

Texts are compared in lower case, without spaces at either end. A status becomes the known
one it equals, or else the only one within two single-character edits. Categories that are
equal in this comparison all take their commonest spelling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATUSES = ("Complete", "Shipped", "Processing", "Cancelled", "Returned")
MAX_EDITS = 2


def compared(text: Column) -> Column:
    return F.lower(F.trim(text))


def repaired_status(text: Column, statuses: Sequence[str] = STATUSES) -> Column:
    """The status ``text`` stands for; null if none or several are as near."""
    plain = compared(text)
    equal = F.coalesce(*[F.when(plain == status.lower(), F.lit(status)) for status in statuses])
    distances = [(F.levenshtein(plain, F.lit(status.lower()), MAX_EDITS), status) for status in statuses]
    near = F.array_compact(F.array(*[F.when(d.between(0, MAX_EDITS), F.lit(status)) for d, status in distances]))
    return F.coalesce(equal, F.when(F.size(near) == 1, F.element_at(near, 1)))


def status_repairs(sales: DataFrame) -> DataFrame:
    """``raw_text``, ``clean_text`` and ``row_count`` for every status text."""
    counts = sales.where("status IS NOT NULL").groupBy(F.col("status").alias("raw_text"))
    counts = counts.agg(F.count("*").alias("row_count"))
    return counts.select("raw_text", repaired_status(F.col("raw_text")).alias("clean_text"), "row_count")


def category_repairs(stock: DataFrame) -> DataFrame:
    """``raw_text``, ``clean_text`` and ``row_count`` for every category text.

    Of equally common spellings the first in code point order wins.
    """
    counts = stock.where("product_category IS NOT NULL").groupBy(F.col("product_category").alias("raw_text"))
    counts = counts.agg(F.count("*").alias("row_count"))
    spelled = counts.groupBy(compared(F.col("raw_text")).alias("_key"), F.trim("raw_text").alias("_spelling"))
    spelled = spelled.agg(F.sum("row_count").alias("_n"))
    best = spelled.groupBy("_key").agg(F.min_by("_spelling", F.struct(-F.col("_n"), "_spelling")).alias("clean_text"))
    keyed = counts.withColumn("_key", compared(F.col("raw_text")))
    return keyed.join(best, "_key").select("raw_text", "clean_text", "row_count")


def with_repaired_status(sales: DataFrame) -> DataFrame:
    """All lines with their status mended; null and doubtful texts stay."""
    return sales.withColumn("status", F.coalesce(repaired_status(F.col("status")), F.col("status")))


def with_repaired_categories(stock: DataFrame, repairs: DataFrame) -> DataFrame:
    """All units with their category spelled as ``repairs`` say."""
    changed = repairs.where("raw_text <> clean_text").select(F.col("raw_text").alias("_raw"), "clean_text")
    both = stock.join(changed, F.col("product_category") == F.col("_raw"), "left")
    mended = both.withColumn("product_category", F.coalesce("clean_text", "product_category"))
    return mended.select(*stock.columns)


_STATUS_DISTANCES = f"""
SELECT raw_text, row_count, s, levenshtein(lower(trim(raw_text, ' ')), lower(s)) AS d
FROM (SELECT status AS raw_text, count(*) AS row_count FROM order_items WHERE status IS NOT NULL GROUP BY 1),
     (SELECT unnest({list(STATUSES)}) AS s)
"""

REPAIR_REPORT_TEXTS_SQL = f"""
WITH c AS (SELECT product_category AS raw_text, count(*) AS n, trim(product_category, ' ') AS spelling
           FROM inventory_items WHERE product_category IS NOT NULL GROUP BY ALL),
p AS (SELECT lower(spelling) AS k, spelling, sum(n) AS n FROM c GROUP BY ALL),
b AS (SELECT DISTINCT ON (k) k, spelling FROM p ORDER BY k, n DESC, spelling)
SELECT 'order_items' AS table_name, raw_text,
       CASE WHEN min(d) = 0 THEN min(s) FILTER (d = 0)
            WHEN count(*) FILTER (d <= {MAX_EDITS}) = 1 THEN min(s) FILTER (d <= {MAX_EDITS}) END AS clean_text,
       row_count
FROM ({_STATUS_DISTANCES}) GROUP BY raw_text, row_count
UNION ALL
SELECT 'inventory_items', raw_text, b.spelling, n FROM c JOIN b ON b.k = lower(c.spelling)
"""
