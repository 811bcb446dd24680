"""Token ids in compressed files that can be decoded in parallel.

A range asymmetric numeral system codes each id with about as many bits as its
frequency over the whole corpus asks for.  The frequency table is static and
shared by all blocks.  A block holds whole documents and is coded on its own by
interleaved states, one for each lane of a row of ids.  Checkpoints of all
states let a reader start inside a block, and a checksum guards each block.

A folder holds two Parquet tables: ``frequencies`` and ``blocks``, whose rows are
in ascending order of document.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltag.llm.tokenization import WordEncoder
from reeltag.session import saved

BLOCK_TOKENS = 1 << 18
LANES = 1024
CHECKPOINT_ROWS = 128
SCALE_BITS = 18
_LEAST = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_BLOCK = "part long, block long, first_token long, doc_ids array<{}>, doc_tokens array<long>, n_tokens long"


class FrequencyTable:
    """Frequencies scaled to a sum of 2**SCALE_BITS; every id that occurs keeps at least 1.  Without ids, all is empty."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        order = np.argsort(ids)
        self.ids, counts = ids[order].astype(np.uint32), counts[order].astype(float)
        scaled = np.maximum(1, np.floor(counts / counts.sum() * (1 << SCALE_BITS))).astype(np.int64)
        while len(scaled) and (gap := (1 << SCALE_BITS) - int(scaled.sum())):
            largest = np.argsort(-scaled, kind="stable")[:abs(gap)]
            scaled[largest] += np.where(scaled[largest] + np.sign(gap) > 0, np.sign(gap), 0)
        self.frequency = scaled.astype(np.uint64)
        self.start = (np.cumsum(scaled) - scaled).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(scaled), dtype=np.uint32), scaled)
        self.position = np.zeros(int(self.ids.max(initial=0)) + 1, dtype=np.uint32)
        self.position[self.ids] = np.arange(len(scaled))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> dict[str, bytes]:
    """Code ``ids``; returns the words, and for each checkpoint the states and the place in the words."""
    symbols = table.position[ids]
    states = np.full(LANES, _LEAST)
    words: list[np.ndarray] = []
    checkpoints, emitted = [], 0
    for row in range((len(ids) - 1) // LANES, -1, -1):
        s = symbols[row * LANES:(row + 1) * LANES]
        x, f = states[:len(s)], table.frequency[s]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        out = x[full].astype(np.uint32)
        x = np.where(full, x >> _WORD, x)
        quotient = x // f
        states[:len(s)] = (quotient << _SCALE) + (x - quotient * f) + table.start[s]
        words.append(out)
        emitted += len(out)
        if row % CHECKPOINT_ROWS == 0:
            checkpoints.append((states.copy(), emitted))
    stream = np.concatenate(words[::-1] or [np.zeros(0, np.uint32)])
    checkpoints = checkpoints[::-1]
    return {"words": stream.astype("<u4").tobytes(),
            "states": b"".join(s.astype("<u8").tobytes() for s, _ in checkpoints),
            "places": np.array([emitted - e for _, e in checkpoints], "<u4").tobytes()}


def decode_block(block: dict, table: FrequencyTable, first: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``end`` of a block, starting at the last checkpoint before ``first``."""
    end = block["n_tokens"] if end is None else min(end, block["n_tokens"])
    if first >= end:
        return np.zeros(0, np.uint32)
    checkpoint = first // LANES // CHECKPOINT_ROWS
    words = np.frombuffer(block["words"], "<u4").astype(np.uint64)
    states = np.frombuffer(block["states"], "<u8").reshape(-1, LANES)[checkpoint].astype(np.uint64)
    place = int(np.frombuffer(block["places"], "<u4")[checkpoint])
    low = np.uint64((1 << SCALE_BITS) - 1)
    begin = checkpoint * CHECKPOINT_ROWS * LANES
    found = []
    for at in range(begin, end, LANES):
        n = min(LANES, block["n_tokens"] - at)
        x = states[:n]
        slot = x & low
        s = table.symbol[slot]
        x = table.frequency[s] * (x >> _SCALE) + slot - table.start[s]
        short = np.flatnonzero(x < _LEAST)
        x[short] = (x[short] << _WORD) | words[place:place + len(short)]
        place += len(short)
        states[:n] = x
        found.append(s)
    return table.ids[np.concatenate(found)[first - begin:end - begin]]


def block_checksum(block: dict) -> int:
    return crc32(block["places"], crc32(block["states"], crc32(block["words"])))


def token_blocks(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` into blocks of whole documents in ascending doc_id order.

    Documents are dealt to ranges of doc_id; ``part`` and ``block`` number the
    ranges and the blocks in each, and ``first_token`` counts the range's ids before.
    """
    source = docs.select("doc_id", "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = source.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = WordEncoder(tokenizer), TaskContext.get().partitionId()
        block = first = size = 0
        names: list = []
        texts: list[np.ndarray] = []

        def full() -> pd.DataFrame:
            return pd.DataFrame({
                "part": [part], "block": [block], "first_token": [first], "doc_ids": [names],
                "doc_tokens": [[len(t) for t in texts]], "n_tokens": [size],
                "ids": [np.concatenate(texts).astype("<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4").tobytes()]})

        for f in frames:
            for doc_id, ids in zip(f["doc_id"].array, encoder.encode(f["text"])):
                names.append(None if pd.isna(doc_id) else doc_id)
                texts.append(np.append(ids, np.uint32(end_id)))
                size += len(texts[-1])
                if size >= BLOCK_TOKENS:
                    yield full()
                    block, first, size, names, texts = block + 1, first + size, 0, [], []
        if texts:
            yield full()

    id_type = source.schema["doc_id"].dataType.simpleString()
    return ordered.mapInPandas(run, _BLOCK.format(id_type) + ", ids binary")


def _ids(raw: bytes, n: int) -> np.ndarray:
    return np.frombuffer(raw, "<u2" if len(raw) == 2 * n else "<u4")


def token_frequencies(blocks: DataFrame) -> DataFrame:
    """Count each id (id, count) over all ``blocks``; tasks add up their own counts first."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(0, np.int64)
        for f in frames:
            for raw, n in zip(f["ids"], f["n_tokens"]):
                more = np.bincount(_ids(raw, n), minlength=len(counts))
                more[:len(counts)] += counts
                counts = more
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"id": seen, "count": counts[seen]})

    return (blocks.select("ids", "n_tokens").mapInPandas(run, "id long, count long")
            .groupBy("id").agg(F.sum("count").alias("count")))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> None:
    """Tokenise ``docs(doc_id, text)``, append ``end_id`` to each text and write a token folder.

    A null text counts as empty, null ids come first, repeated rows are kept and
    extra columns ignored.  An empty table gives a folder without blocks.
    """
    blocks = saved(token_blocks(docs, tokenizer, end_id), "token_blocks")
    token_frequencies(blocks).coalesce(1).write.parquet(f"{folder}/frequencies")
    table = _frequencies(docs.sparkSession, folder)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _table(shared.value)
        for f in frames:
            for i in range(len(f)):
                row = f.iloc[i:i + 1].drop(columns="ids")
                coded = encode_block(_ids(f["ids"].iloc[i], f["n_tokens"].iloc[i]), coder)
                yield row.assign(**{k: [v] for k, v in coded.items()}, checksum=[block_checksum(coded)])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in blocks.drop("ids").schema)
    # one file for each range of ids, in their order
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = blocks.repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("block")
    (ordered.mapInPandas(run, schema + ", words binary, states binary, places binary, checksum long")
     .write.option("compression", "none").parquet(f"{folder}/blocks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, ids) for every document of a token folder.

    ``start`` counts the ids of all documents before it, and ids are
    little-endian unsigned 32-bit numbers.  A damaged block raises an error.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    sizes = {r["part"]: r["n"] for r in blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    starts, total = {}, 0
    for part in sorted(sizes):
        starts[part] = total
        total += sizes[part]
    shared = spark.sparkContext.broadcast((_frequencies(spark, folder), starts))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequencies, before = shared.value
        table = _table(frequencies)
        for f in frames:
            for block in f.to_dict("records"):
                if block_checksum(block) != block["checksum"]:
                    raise ValueError(f"block {block['block']} of part {block['part']} is damaged")
                ids = decode_block(block, table).astype("<u4")
                ends = np.cumsum(block["doc_tokens"])
                begins = ends - block["doc_tokens"]
                yield pd.DataFrame({"doc_id": block["doc_ids"],
                                    "start": before[block["part"]] + block["first_token"] + begins,
                                    "ids": [ids[a:b].tobytes() for a, b in zip(begins, ends)]})

    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInPandas(run, f"doc_id {id_type}, start long, ids binary")


def _frequencies(spark: SparkSession, folder: str) -> tuple[bytes, bytes]:
    """The frequency table, which holds one row at most for each id of the vocabulary."""
    rows = spark.read.parquet(f"{folder}/frequencies").toPandas()
    return rows["id"].to_numpy(np.int64).tobytes(), rows["count"].to_numpy(np.int64).tobytes()


def _table(frequencies: tuple[bytes, bytes]) -> FrequencyTable:
    return FrequencyTable(*(np.frombuffer(x, np.int64) for x in frequencies))
