"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix, and the middle moves to the end
behind markers. Each batch is cut as Arrow arrays: texts become lists of
characters, the flattened characters know their text and their place in it,
and those of one role are gathered into lists again and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
GROUP_BYTES = 1 << 20  # texts are cut in groups of about this size, which bounds the memory of a task


def characters(texts: pa.StringArray) -> pa.ListArray:
    """The characters (code points) of each text, as lists over the text's own bytes."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    first, last = int(ends[0]), int(ends[-1])
    begins = np.ones(last - first + 1, bool)
    if last > first:
        begins[:-1] = (np.frombuffer(data, np.uint8)[first:last] & 0xC0) != 0x80
        begins[ends - first] = True  # a text never continues a character of the one before
    starts = np.flatnonzero(begins).astype(np.int32)
    units = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts + np.int32(first)), data)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, ends - first), pa.int32()), units)


def cut_texts(texts: pa.StringArray, one: pa.Array, other: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Characters before each text's two cuts, its length, and its prefix, middle and suffix.

    Both numbers are taken modulo the length plus one; the smaller is the first cut.
    """
    lists = characters(texts)
    size = np.diff(lists.offsets.to_numpy()).astype(np.int64)
    cuts = np.sort([one.to_numpy() % (size + 1), other.to_numpy() % (size + 1)], axis=0)
    units = pc.list_flatten(lists)
    parent = pc.list_parent_indices(lists)
    place = pc.subtract(pa.array(np.arange(len(units))), pc.take(pa.array(np.cumsum(size) - size), parent))
    after = [pc.greater_equal(place, pc.take(pa.array(c), parent)) for c in cuts]
    roles = [pc.invert(after[0]), pc.and_not(after[0], after[1]), after[1]]
    parts = []
    for role, count in zip(roles, (cuts[0], cuts[1] - cuts[0], size - cuts[1])):
        stops = pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32())
        parts.append(pc.binary_join(pa.ListArray.from_arrays(stops, units.filter(role)), ""))
    return cuts, size, parts


def _groups(texts: pa.StringArray) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``GROUP_BYTES`` bytes each."""
    total = np.cumsum(pc.binary_length(texts).to_numpy()) // GROUP_BYTES
    edges = [0, *(np.flatnonzero(np.diff(total)) + 1).tolist(), len(texts)]
    return zip(edges, edges[1:])


def _rearrange(texts: pa.Array, one: pa.Array, other: pa.Array, form: pa.Array) -> pa.Array:
    found = []
    for a, b in _groups(texts):
        text, kind = texts.slice(a, b - a), form.slice(a, b - a)
        cuts, size, (prefix, middle, suffix) = cut_texts(text, one.slice(a, b - a), other.slice(a, b - a))
        psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
        spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
        output = pc.case_when(pc.make_struct(pc.equal(kind, "psm"), pc.equal(kind, "spm")), psm, spm, text)
        found.append(pa.StructArray.from_arrays(
            [output, pa.array(size), pa.array(cuts[0]), pa.array(cuts[1] - cuts[0])],
            names=["output", "n", "prefix", "middle"]))
    return pa.concat_arrays(found)


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of 100 texts are rearranged, of which ``suffix_first`` of 100 begin
    with the suffix (``spm``), the others with the prefix (``psm``). Texts that are
    empty or hold a marker stay as they are (``plain``, without character counts).
    Choices and cuts come from a hash of ``seed`` and the id, so a rerun gives the
    same rows; rows that repeat an id are cut alike, and a null id counts as empty
    text. A null text is empty. Other columns of ``docs`` are ignored.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    one, other, share, order = (F.conv(F.substring(key, at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25))
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = F.lit(False)
    for marker in MARKERS:
        marked = marked | text.contains(marker)
    form = (F.when((text == "") | marked | (share % 100 >= percent), "plain")
            .when(order % 100 < suffix_first, "spm").otherwise("psm"))
    udf = F.arrow_udf(_rearrange, "output string, n bigint, prefix bigint, middle bigint")
    found = docs.select(F.col(id_col), form.alias("form"), udf(text, one, other, form).alias("found"))
    moved = F.col("form") != "plain"
    return found.select(id_col, F.col("found.n").alias("n"), "form",
                        F.when(moved, F.col("found.prefix")).alias("prefix_chars"),
                        F.when(moved, F.col("found.middle")).alias("middle_chars"),
                        F.col("found.output").alias("output"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that a row of ``fill_in_middle`` was made from."""
    def around(marker: str, text: Column) -> tuple[Column, Column]:
        return F.substring_index(text, marker, 1), F.substring_index(text, marker, -1)

    body, middle = around(MIDDLE, output)
    _, after_prefix = around(PREFIX, body)
    prefix, suffix = around(SUFFIX, after_prefix)
    later, early = around(PREFIX, F.substring_index(body, SUFFIX, -1))
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(early, middle, later)).otherwise(output))
