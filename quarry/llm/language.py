"""Language identification by compression.

Each language is a Zstandard raw-content dictionary: a stretch of its own text.
A text belongs to the language whose dictionary lets it be written in the
fewest bytes; a narrow margin over the runner-up marks the answer as unsure.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import set_aside
from quarry.operators.ranking import top_n_per_group

UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")  # and some number signs, which are no letters
LEVEL = 6
MARGIN_STEPS = 10_000  # in which margins from 0 to 1 are counted
BLOCK_BYTES = 4096  # texts are compressed in blocks, so a long text leans on the dictionary throughout


def learn_dictionaries(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id",
                       text_col: str = "text", samples: int = 64,
                       max_bytes: int = 131_072) -> dict[str, bytes]:
    """Raw dictionary content per language, commonest language first.

    A bounded sample is used: at most ``samples`` whole texts of 200 to 8,000
    characters per language (any length if a language has none such), picked
    by a hash of their id, and ``max_bytes`` of them. Rows without a language
    or text teach nothing.
    """
    usable = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.when(F.length(text_col).between(200, 8000), 0).otherwise(F.length(text_col)).alias("odd"))
    counts = {r.lang: r.rows for r in usable.groupBy("lang").agg(F.count("*").alias("rows")).collect()}
    keys = usable.select("lang", "odd", F.xxhash64("id", "text").alias("pick"))
    chosen = top_n_per_group(keys, ["lang"], [F.col("odd"), F.col("pick")], samples)
    # At most `samples` rows per language, so the chosen keys are small.
    texts = (usable.withColumn("pick", F.xxhash64("id", "text"))
             .join(F.broadcast(chosen.select("lang", "pick").distinct()), ["lang", "pick"])
             .select("lang", "pick", F.substring("text", 1, max_bytes).alias("text"))
             .dropDuplicates(["lang", "pick"]).orderBy("lang", "pick").collect())
    content: dict[str, bytes] = {}
    for row in texts:
        content[row.lang] = (content.get(row.lang, b"") + row.text.lower().encode())[:max_bytes]
    return {lang: content[lang] for lang in sorted(content, key=lambda x: (-counts[x], x))}


class Classifier:
    """The compressors of all languages, built once per Python worker."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.names = list(dictionaries)
        self.compressors = [
            zstandard.ZstdCompressor(
                level=LEVEL, write_checksum=False, write_content_size=False, write_dict_id=False,
                dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for d in dictionaries.values()]

    def classify(self, text: str | None) -> tuple[str, float]:
        """The best language and its margin over the next, as a share of the next one's size."""
        if not text or not self.names or not any(c[0].isalpha() for c in LETTER.finditer(text)):
            return UNDETERMINED, 0.0
        data = text.lower().encode()
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = [sum(len(c.compress(b)) for b in blocks) for c in self.compressors]
        best = sizes.index(min(sizes))
        rest = min(sizes[:best] + sizes[best + 1:], default=2 * sizes[best])
        return self.names[best], (rest - sizes[best]) / rest


def size_class(text_col: str) -> Column:
    """The number of binary digits of a text's length in bytes."""
    return F.length(F.bin(F.octet_length(text_col)))


def is_clear(score: Column, size: Column, margins: dict[int, float]) -> Column:
    """Whether ``score`` reaches the margin of the nearest known text length."""
    if not margins:
        return score > 0
    nearest = {n: margins[min(sorted(margins), key=lambda k: abs(k - n))] for n in range(33)}
    of_size = F.create_map(*(F.lit(x) for pair in nearest.items() for x in pair))
    return (score > 0) & (score >= F.coalesce(F.element_at(of_size, size), F.lit(0.0)))


def learn_margins(identified: DataFrame, size: Column, quantile: float = 0.01,
                  lang_col: str = "lang") -> dict[int, float]:
    """The margin that all but ``quantile`` of the rightly classified texts reach.

    ``identified`` comes from ``identify_languages`` and has the true language
    in ``lang_col``; all its rows count. There is one margin per ``size``, the
    texts' ``size_class``, rounded down to a ten-thousandth: scores are counted
    in such steps, so only these counts reach the driver.
    """
    # Wrong answers are counted without a step: a filter on the answers would classify every text twice.
    right = F.col("lang_pred") == F.col(lang_col)
    step = F.when(right, F.floor(F.col("score") * MARGIN_STEPS)).alias("step")
    steps: dict[int, list[tuple[int, int]]] = {}
    for row in identified.groupBy(size.alias("size"), step).agg(F.count("*").alias("texts")).collect():
        if row.step is not None:
            steps.setdefault(row.size, []).append((row.step, row.texts))
    margins = {}
    for n, found in sorted(steps.items()):
        below = int(quantile * sum(texts for _, texts in found))
        for step, texts in sorted(found):
            below -= texts
            if below < 0:
                margins[n] = step / MARGIN_STEPS
                break
    return margins


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.0,
                       id_col: str = "doc_id", text_col: str = "text",
                       margins: dict[int, float] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_sure`` per row.

    The whole text is compressed once per language. ``score`` (0 to 1) is the
    margin over the runner-up. Null texts and texts without a letter are
    ``und`` with score 0; equal sizes go to the commoner language. ``lang_sure``
    is false for ``und`` and for texts of 200 bytes or more whose margin is not
    over ``min_margin`` (shorter texts compress too coarsely to judge by one
    margin). With ``margins`` from ``learn_margins``, texts of any length are
    judged by those instead. All columns of ``docs`` stay; columns with the
    three new names are replaced.
    """
    kept, given = set_aside(docs.drop("lang_pred", "score", "lang_sure"), text_col)

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = Classifier(dictionaries)
        for column in columns:
            found = [classifier.classify(t) for t in column.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                names=["lang", "score"])

    predict.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    udf = F.arrow_udf(predict, "lang string, score double")
    found = kept.withColumn("_found", udf(F.col(text_col)))
    wide = ((F.octet_length(text_col) < 200) | (F.col("_found.score") > min_margin) if margins is None
            else is_clear(F.col("_found.score"), size_class(text_col), margins))
    sure = (F.col("_found.lang") != UNDETERMINED) & wide
    return found.select(*given, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"),
                        sure.alias("lang_sure"))
