"""Quality rules: lines that a host repeats across its documents go, and so do documents left without much else.

Lines are compared in lower case with single spaces, by hash. A line is boilerplate when it stands in more than
``most`` different texts of one host (the column ``source``). Texts that have the same widely shared lines and less than
a tenth of other words count as one here, so that the lines of a text with many copies aren't taken for boilerplate.
A document fails when more than half of its words stand in boilerplate lines, when it has too
few words, or when its words mostly repeat themselves.

Null and empty texts have no words and fail. Documents without a source form one host. Repeated rows are judged
alike. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from outletlens.llm.chunks import portions
from outletlens.llm.shingles import runs, word_hashes
from outletlens.sources.tables import read_table
from outletlens.sources.warehouse import scratch_table

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
MOST_TEXTS = 10  # of one host that may share a line

_NOT_CHARS = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))  # white space, and bytes that continue a character
_MEASURES = "row long, doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, host string, text_key long, lines array<struct<line: long, words: long>>"


def _line(words: list[bytes]) -> int:
    """Hash of a line by its words, as a signed 64-bit integer."""
    return xxhash.xxh3_64_intdigest(b" ".join(words).lower()) - (1 << 63)


def _repeated(triples: np.ndarray) -> int:
    """Words that lie in a run of three words found more than once."""
    order = np.sort(triples)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    inside = np.zeros(len(triples) + 2, bool)
    at = np.flatnonzero(np.isin(triples, twice))
    inside[at] = inside[at + 1] = inside[at + 2] = True
    return int(inside.sum())


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        every = batch.column("text").to_pylist()
        for some in portions(every, 1_000_000):
            texts = [text or b"" for text in every[some]]
            words, n_words = word_hashes(texts)
            triples, have = runs(words, n_words, 3)
            ends = np.cumsum(have)
            rows = []
            for i, text in enumerate(texts):
                own, lines, full = triples[ends[i] - have[i] : ends[i]], {}, [line for line in text.split(b"\n") if line.strip()]
                for line in full:
                    of = line.split()
                    lines[key] = lines.get(key := _line(of), 0) + len(of)
                rows.append((
                    len(text.translate(None, _NOT_CHARS)), len(text) - len(text.translate(None, SYMBOLS)), len(full) - len(set(full)), _repeated(own),
                    [{"line": k, "words": n} for k, n in lines.items()]))
            chars, symbols, duplicates, repeated, lines = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row")[some], batch.column("doc_id")[some], pa.array(n_words), *(pa.array(x, pa.int64()) for x in (chars, symbols, duplicates, repeated)),
                 batch.column("host")[some], batch.column("text_key")[some], pa.array(lines, pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())])))],
                names=["row", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "host", "text_key", "lines"])


def row_key(docs: DataFrame) -> Column:
    """Tells rows apart by what the rules read of them."""
    return F.xxhash64(docs.doc_id, docs.source, docs.text)


def _boilerplate(lines: DataFrame, most: int) -> DataFrame:
    """The places (host and line) that more than ``most`` different texts share."""
    texts = lines.dropDuplicates(["place", "text_key"])
    often = texts.groupBy("place").count().filter(F.col("count") > most).select("place")
    shared = texts.join(often, "place").select("place", "host", "text_key", "n_words", "words")
    # A text with little but widely shared lines counts as one with all that have the same of these lines.
    kinds = shared.groupBy("host", "text_key").agg((10 * (F.max("n_words") - F.sum("words")) < F.max("n_words")).alias("little_else"), F.sum(F.col("place") % (1 << 40)).alias("all_lines"))
    kinds = kinds.select(F.col("host").alias("at"), F.col("text_key").alias("of"), F.when(F.col("little_else"), F.col("all_lines")).otherwise(F.col("text_key")).alias("kind"))
    counted = shared.join(kinds, F.col("host").eqNullSafe(F.col("at")) & (F.col("text_key") == F.col("of"))).select("place", "kind").distinct().groupBy("place").count()
    return counted.filter(F.col("count") > most).select("place")


def judge(docs: DataFrame, most: int = MOST_TEXTS) -> DataFrame:
    """The measures and the verdict for each row of ``docs``, with the boilerplate lines it has (``boilerplate``)."""
    read = docs.select(row_key(docs).alias("row"), docs.doc_id.cast("long").alias("doc_id"), docs.source.cast("string").alias("host"), F.xxhash64(docs.text).alias("text_key"), docs.text.cast("binary").alias("text"))
    rows = scratch_table(read.mapInArrow(_measures, _MEASURES), "quality_measures")
    lines = rows.select("row", "text_key", "n_words", F.explode("lines").alias("of"), "host").select(
        "row", "text_key", "host", "n_words", F.xxhash64("host", "of.line").alias("place"), "of.line", "of.words")
    common = scratch_table(_boilerplate(lines, most), "quality_boilerplate")
    found = lines.join(common, "place").groupBy("row", "line").agg(F.max("words").alias("words"))
    found = found.groupBy("row").agg(F.sum("words").alias("n_boilerplate_words"), F.collect_list("line").alias("boilerplate"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    taken = F.coalesce("n_boilerplate_words", F.lit(0))
    return rows.join(found, "row", "left").select(
        "row", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (2 * taken <= F.col("n_words"))).alias("kept"), taken.alias("n_boilerplate_words"), "boilerplate")


@F.pandas_udf(StringType())
def _without(text: pd.Series, lines: pd.Series) -> pd.Series:
    """The texts without their lines of the given hashes."""
    def clean(text: str, drop: np.ndarray) -> str:
        drop = set(drop.tolist())
        return "\n".join(line for line in text.split("\n") if not (of := line.encode().split()) or _line(of) not in drop)

    return pd.Series([t if d is None else clean(t, d) for t, d in zip(text, lines, strict=True)], dtype=object)


def filter_documents(docs: DataFrame, most: int = MOST_TEXTS) -> DataFrame:
    """The documents that pass, without their boilerplate lines; same columns as ``docs``."""
    judged = judge(docs, most).filter("not kept or boilerplate is not null").select(F.col("row").alias("at"), "kept", "boilerplate").dropDuplicates(["at"])
    rows = docs.select(F.struct("*").alias("doc"), row_key(docs).alias("row"))
    passed = rows.join(judged, F.col("row") == F.col("at"), "left").filter("coalesce(kept, true)")
    text = _without("doc.text", "boilerplate")
    return passed.withColumn("text", text).select(*[
        F.col("text") if name == "text" else F.length("text").cast("long").alias(name) if name == "n_chars" else F.col("doc").getField(name).alias(name) for name in docs.columns])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge(read_table(spark, root, "documents")).drop("row", "boilerplate")
