"""The wide projection of raw reports stays in methods that Java compiles."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom.operators import cleaning as C

#: Bytes of code above which Java only interprets a method.
LONGEST = 8000


def longest_method(df) -> int:
    debug = getattr(getattr(df.sparkSession._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    parts = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max((parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())), default=0)


def test_reports_are_parsed_by_compiled_code(spark):
    raw = spark.range(3).select(*[F.col("id").cast("string").alias(c) for c in [*C.BUSINESS_COLUMNS, *C.LOAD_ORDER]])
    assert 0 < longest_method(C.parsed_reports(raw)) < LONGEST
