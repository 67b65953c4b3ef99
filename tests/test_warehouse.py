"""Tables that a job writes for itself."""

import pyarrow as pa

from outletlens.sources.warehouse import scratch_table


def test_long_rows_go_to_python_a_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    rows = spark.range(0, 40, 1, 1).selectExpr("repeat(cast(id % 10 as string), 1000000) as text")
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    found = [r["size"] for r in scratch_table(rows.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(found) > 40_000_000
    assert max(found) < 10_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
