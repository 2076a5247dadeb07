"""Rebuild each session's final text from its editing events.

Every edit depends on the text before it, yet no task holds all edits of a session. They
are cut into chunks of `event_id div chunk_size`. The first chunk of a session starts from
an empty text, so its edits are simply applied; most sessions have no other. For the rest

1. each chunk gives the length of the text after it as a function of the length before;
2. these functions, followed from the start of a session, give the length at the start of
   each chunk;
3. each chunk's edits are applied to a text of that length whose characters are still
   unknown, which leaves a list of new pieces and stretches of the earlier text;
4. neighbouring lists are joined, up to `FAN_IN` at a time, until one is left: the text.

In 2 and 4 the number of rounds grows with the logarithm of the longest session.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytrail.functions.edits import parsed_edit_columns, with_edits
from keytrail.functions.splices import LengthAfter, Move, Pieces, Splice, written
from keytrail.operators.events import deduplicate, is_keypress
from keytrail.sources.storage import materialize

#: Event numbers in a chunk. Only few sessions are longer.
EDIT_CHUNK_SIZE = 32_768
#: Chunks, or results for several chunks, that one task puts together.
FAN_IN = 32
#: Characters from which on a text is kept in pieces while it is edited.
LONG_TEXT = 100_000

_FUNCTION = "id string, node long, x array<long>, y array<long>, slope long"
_PIECES = "id string, node long, pieces array<struct<start: long, end: long, text: string>>"
_PIECE_LIST = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("text", pa.string())]))


def parsed_edits(events: DataFrame) -> DataFrame:
    """One structured edit per distinct non-Nonproduction event."""
    return (
        deduplicate(events)
        .where(F.col("activity") != "Nonproduction")
        .select("id", "event_id", *parsed_edit_columns(), "cursor_position")
        .select("id", "event_id", "kind", "old_text", "new_text", "cursor_position",
                "from_start", "from_end", "to_start", "to_end")
    )


def _edits(chunk: pa.StructArray) -> list[Splice | Move]:
    """The edits of a chunk in order."""
    column = lambda name: chunk.field(name).to_pylist()
    edits = list(map(Splice, column("start"), column("end"), column("new_text")))
    if chunk.field("start").null_count:
        moves = map(Move, *map(column, ("from_start", "from_end", "to_start", "to_end")))
        edits = [move if edit.start is None else edit for edit, move in zip(edits, moves)]
    return edits


def replayed_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[Splice | Move]]]:
    for batch in batches:
        edits, bounds = batch.column("edits").values, batch.column("edits").offsets.to_pylist()
        for k in range(batch.num_rows):
            yield batch.slice(k, 1), _edits(edits.slice(bounds[k], bounds[k + 1] - bounds[k]))


def _begun(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the edits of first chunks into texts."""
    for batch in batches:
        edits, bounds = batch.column("edits").values, batch.column("edits").offsets.to_pylist()
        first = pc.fill_null(pc.equal(batch.column("node"), 0), False)
        texts, inserted = [], []
        for k, begins in enumerate(first.to_pylist()):
            chunk = edits.slice(bounds[k], bounds[k + 1] - bounds[k])
            inserted.append(pc.sum(pc.utf8_length(chunk.field("new_text"))).as_py() or 0)
            texts.append(_first_text(chunk, inserted[-1]) if begins else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"), batch.column("node"), pa.array(texts, pa.string()), pa.array(inserted, pa.int64()),
                pc.if_else(first, pa.scalar(None, batch.column("edits").type), batch.column("edits")),
            ],
            names=["id", "node", "text", "inserted", "edits"],
        )


def _first_text(chunk: pa.StructArray, inserted: int) -> str:
    if inserted > LONG_TEXT:
        text = Pieces([])
        for edit in _edits(chunk):
            text.apply(edit)
        return "".join(text.parts)
    start, end = (pc.fill_null(chunk.field(name), 0).to_numpy(zero_copy_only=False).tolist() for name in ("start", "end"))
    places = pc.indices_nonzero(chunk.field("start").is_null())
    offsets = [chunk.field(name).take(places).to_pylist() for name in ("from_start", "from_end", "to_start", "to_end")]
    return written(start, end, chunk.field("new_text").to_pylist(), dict(zip(places.to_pylist(), map(Move, *offsets))))


def _length_functions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, edits in replayed_chunks(batches):
        found = LengthAfter()
        for edit in edits:
            found.apply(edit)
        yield pa.RecordBatch.from_arrays(
            [row.column("id"), row.column("node"), pa.array([found.x]), pa.array([found.y]), pa.array([found.slope])],
            names=["id", "node", "x", "y", "slope"],
        )


def _children(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[dict]]]:
    """Each row of `_by_parent`, and its nodes in order."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            yield row, row["nodes"]


def _by_parent(nodes: DataFrame) -> DataFrame:
    """One row per `FAN_IN` neighbouring nodes, numbered like a chunk, with the nodes in order."""
    node = F.struct("node", *[c for c in nodes.columns if c not in ("id", "node")])
    numbered = nodes.withColumn("parent", F.expr(f"node div {FAN_IN}")).repartition(_parts(nodes), "id", "parent")
    return numbered.groupBy("id", "parent").agg(F.sort_array(F.collect_list(node)).alias("nodes"))


def _one_function(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, nodes in _children(batches):
        whole, *later = [LengthAfter(n["x"], n["y"], n["slope"]) for n in nodes]
        for function in later:
            whole.then(function.x, function)
        yield pa.RecordBatch.from_pydict(
            {"id": [row["id"]], "node": [row["parent"]], "x": [whole.x], "y": [whole.y], "slope": [whole.slope]})


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, nodes in _children(batches):
        lengths = [row["before"]]
        for n in nodes[:-1]:
            lengths.append(LengthAfter(n["x"], n["y"], n["slope"])(lengths[-1]))
        yield pa.RecordBatch.from_pydict(
            {"id": [row["id"]] * len(nodes), "node": [n["node"] for n in nodes], "before": lengths})


def _lengths_before(functions: DataFrame, last: int) -> DataFrame:
    """(id, node, before): the length of the text in front of each node, numbered up to `last`."""
    grouped = _by_parent(functions)
    if last < FAN_IN:
        known = grouped.withColumn("before", F.lit(0).cast("long"))
    else:
        grouped = materialize(grouped, "length_functions")
        before = _lengths_before(grouped.mapInArrow(_one_function, _FUNCTION), last // FAN_IN)
        known = grouped.join(before.withColumnRenamed("node", "parent"), ["id", "parent"])
    return known.mapInArrow(_followed, "id string, node long, before long")


def _listed(session: str, node: int, text: Pieces) -> pa.RecordBatch:
    """A row with the pieces of a text: new ones have a text, stretches of the earlier text a start and an end."""
    rows = [{"text": p} if isinstance(p, str) else {"start": p.start, "end": p.stop} for p in text.merged()]
    return pa.RecordBatch.from_arrays(
        [pa.array([session]), pa.array([node]), pa.array([rows], _PIECE_LIST)], names=["id", "node", "pieces"])


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, edits in replayed_chunks(batches):
        text = Pieces([range(row.column("before")[0].as_py())])
        for edit in edits:
            text.apply(edit)
        yield _listed(row.column("id")[0].as_py(), row.column("node")[0].as_py(), text)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, nodes in _children(batches):
        first, *later = [
            [range(p["start"], p["end"]) if p["text"] is None else p["text"] for p in n["pieces"]] for n in nodes
        ]
        text = Pieces(first)
        for pieces in later:
            text = text.then(pieces)
        yield _listed(row["id"], row["parent"], text)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, nodes in _children(batches):
        text = row["before"]
        for n in nodes:
            yield pa.RecordBatch.from_pydict({"id": [row["id"]], "node": [n["node"]], "before": [text]})
            text = "".join(text[p["start"] : p["end"]] if p["text"] is None else p["text"] for p in n["pieces"])


def texts_before(pieces: DataFrame, last: int) -> DataFrame:
    """(id, node, before): the text in front of each node, numbered up to `last`."""
    grouped = _by_parent(pieces)
    if last < FAN_IN:
        known = grouped.withColumn("before", F.lit(""))
    else:
        grouped = materialize(grouped, "pieces")
        before = texts_before(grouped.mapInArrow(_joined, _PIECES), last // FAN_IN)
        known = grouped.join(before.withColumnRenamed("node", "parent"), ["id", "parent"])
    return known.mapInArrow(_texts, "id string, node long, before string")


def _parts(rows: DataFrame) -> int:
    """Tasks for a step on texts. These are few bytes but much work, so they aren't merged into fewer tasks than configured."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def edit_chunks(events: DataFrame, chunk_size: int = EDIT_CHUNK_SIZE) -> DataFrame:
    """(id, node, edits): the column `edit` of a session's events in chunks, each edit once and in order."""
    return (
        events.withColumn("node", F.expr(f"event_id div {int(chunk_size)}"))
        .repartition(_parts(events), "id", "node")
        .groupBy("id", "node")
        .agg(F.sort_array(F.collect_set("edit")).alias("edits"))
    )


def begun_texts(chunks: DataFrame) -> DataFrame:
    """(id, node, text, inserted, edits): first chunks have a text and no edits any more, others the reverse.

    `inserted` counts the characters that a chunk puts in.
    """
    edits = chunks.schema["edits"].dataType.simpleString()
    return materialize(chunks.mapInArrow(_begun, f"id string, node long, text string, inserted long, edits {edits}"), "begun_texts")


def last_chunk(chunks: DataFrame) -> int:
    """The highest number of a chunk."""
    return chunks.agg(F.max("node")).first()[0] or 0


def chunk_pieces(begun: DataFrame, last: int) -> DataFrame:
    """What each chunk, numbered up to `last`, makes of the text in front of it, as a list of pieces."""
    nothing = F.lit(None).cast("long")
    piece = F.struct(nothing.alias("start"), nothing.alias("end"), "text")
    first = begun.where(F.col("node") == 0)
    pieces = first.select("id", "node", F.array(piece).alias("pieces"))
    if not last:
        return pieces
    zero, later = F.lit(0).cast("long"), begun.where(F.col("node") != 0).select("id", "node", "edits")
    # Nothing stands before the first chunk, so its function is needed for length 0 only.
    known = first.select(
        "id", "node", F.array(zero).alias("x"), F.array(F.char_length("text").cast("long")).alias("y"), zero.alias("slope"))
    lengths = _lengths_before(known.unionByName(later.mapInArrow(_length_functions, _FUNCTION)), last)
    changed = later.join(lengths, ["id", "node"]).select("id", "node", "before", "edits").mapInArrow(_applied, _PIECES)
    return pieces.unionByName(changed)


def final_texts(begun: DataFrame) -> DataFrame:
    """(id, revealed_text) after all chunks of a session."""
    last = last_chunk(begun)
    pieces = chunk_pieces(begun, last)
    while last:
        pieces = _by_parent(pieces).mapInArrow(_joined, _PIECES)
        last //= FAN_IN
    return pieces.select("id", F.array_join("pieces.text", "").alias("revealed_text"))


def replay(events: DataFrame, chunk_size: int = EDIT_CHUNK_SIZE) -> DataFrame:
    """One row per session: `id`, `revealed_text` ('' for a session without edits).

    Repeated rows count once. An edit without a text or a cursor position changes nothing.
    """
    columns = ["id", "event_id", "activity", "text_change", "cursor_position"]
    return final_texts(begun_texts(edit_chunks(with_edits(events.select(*columns)), chunk_size)))


def product_to_keys(events: DataFrame) -> DataFrame:
    """Replayed text length per keypress; NULL for a session without keypresses."""
    keys = deduplicate(events.where(is_keypress()).select("id", "event_id")).groupBy("id").agg(F.count("*").alias("keypresses"))
    length = F.char_length("revealed_text").cast("double")
    return replay(events).join(keys, "id", "left").select(
        "id", F.try_divide(length, F.col("keypresses").cast("double")).alias("product_to_keys"))
