"""Near-duplicate classes: an exact Jaccard self-join over word shingle sets.

The join indexes token-combination prefixes. Tokens (shingles) are ordered from
rare to frequent. Two sets that reach the threshold miss few of each other's tokens,
so their first ``s`` common tokens lie in the first ``missable + s`` tokens of
each. Rare tokens in this extended prefix are index keys of their own. Frequent tokens
are dealt into ``s - 1`` groups by their hash and indexed as pairs within a group:
``s`` common frequent tokens always put two into one group, so no pair is lost.
Candidates are then verified on the full sets.

How the work is spread:

* Token counts cover all texts. (text, token) entries travel packed by token bucket;
  the number of buckets follows the corpus, so a bucket stays small. Where there are many
  buckets, entries are dealt into groups of buckets first, so that packed rows stay long. Tokens that
  occur in a hundredth of a task's texts are few by arithmetic; they rank
  last without an exact count and are spread by text instead of by token.
* Only texts that share enough tokens with others survive to the index.
* Equal sets are one vertex. Each index key first links its members to one leader
  (a star, not all pairs); when that joins them into one class, nothing is left
  to compare. Members of different classes are then compared with each other, and in
  full only where the parities of their token hashes leave room for a link.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.shingles import mix, shingle_sets
from adlens.operators.identity import star_forest
from adlens.session import ensure_checkpoint_dir

#: A token held by at most this many distinct sets is an index key of its own.
RARE_SETS = 16
#: Share of a block's texts from which a token counts as very frequent.
HEAVY_SHARE = 0.01
#: (text, token) entries per bucket: about 60 MB in one task while they are sorted.
BUCKET_ENTRIES = 500_000
#: Entries that a task sorts at a time while it reads texts.
BLOCK_ENTRIES = 500_000
#: Bytes of texts that Spark hands to a task's Python worker at a time.
BATCH_BYTES = 4 << 20
#: Packed rows that a batch of entries is dealt into at most, up to a million buckets.
FAN_OUT = 1000
#: 64-bit words of token parities per set.
PARITY_WORDS = 8


@contextmanager
def lean_queries(spark: SparkSession) -> Iterator[None]:
    """Lets Spark delete shuffle files as soon as the query that wrote them ends, and hand texts to Python a few MB at a time.

    Only for results that are checkpointed inside the block. The caller's settings come back afterwards.
    """
    lean = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    before = {name: spark.conf.get(name) for name in lean}
    for name, value in lean.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _vertex(tokens: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def _set_rows(k: int):
    """(id, vertex, size) per text, and (null, token, texts) per token frequent in a block of texts."""

    def frequent(sets: dict[int, np.ndarray]) -> pd.DataFrame:
        tokens, texts = np.unique(np.concatenate(list(sets.values())), return_counts=True)
        often = texts > max(20, HEAVY_SHARE * len(sets))
        return pd.DataFrame({"id": pd.array([None] * often.sum(), "Int64"), "vertex": pd.array(tokens[often].view(np.int64), "Int64"),
                             "size": texts[often], "heavy": True})

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, held = {}, 0
        for batch in batches:
            vertices, sizes = [], []
            for tokens in shingle_sets(batch["text"], k):
                vertices.append(_vertex(tokens) if len(tokens) else None)
                sizes.append(len(tokens))
                if len(tokens) and vertices[-1] not in seen:
                    seen[vertices[-1]] = tokens
                    held += len(tokens)
                if held > BLOCK_ENTRIES:
                    yield frequent(seen)
                    seen, held = {}, 0
            yield pd.DataFrame({"id": batch["id"], "vertex": pd.array(vertices, "Int64"), "size": sizes, "heavy": False})
        if seen:
            yield frequent(seen)

    return rows


def _pack(keys: np.ndarray, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row per bucket among ``keys``, holding its entries as byte strings."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    bounds = np.r_[np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]), len(keys)] if len(keys) else np.zeros(1, np.int64)
    packed = {"bucket": keys[bounds[:-1]].astype(np.int32)}
    for name, values in columns.items():
        values = values[order]
        packed[name] = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    return pd.DataFrame(packed)


def _unpack(group: pd.DataFrame, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(group[name]), kind)


class Deal:
    """How entries are dealt into ``buckets``: by token, very frequent tokens and ``by_vertex`` ones by vertex."""

    kinds = {"vertex": np.int64, "size": np.int32, "token": np.uint64, "sets": np.int32}

    def __init__(self, buckets: int, heavy: np.ndarray, by_vertex: bool = False):
        self.buckets, self.heavy, self.by_vertex = buckets, heavy, by_vertex
        self.groups = buckets if buckets <= FAN_OUT else math.isqrt(buckets - 1) + 1

    def _bucket(self, entries: dict[str, np.ndarray]) -> np.ndarray:
        spread = mix(entries["vertex"].view(np.uint64))
        if not self.by_vertex:
            spread = np.where(np.isin(entries["token"], self.heavy), spread, entries["token"])
        return (spread % np.uint64(self.buckets)).astype(np.int64)

    def pack(self, entries: dict[str, np.ndarray]) -> pd.DataFrame:
        """Packed rows by bucket, or by group of buckets where there are many."""
        return _pack(self._bucket(entries) % self.groups, entries)

    def finish(self, packed: DataFrame) -> DataFrame:
        """Packed rows by bucket; a group of buckets passes through a task batch by batch."""
        if self.groups == self.buckets:
            return packed

        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, group in batch.groupby("bucket"):
                    entries = {name: _unpack(group, name, self.kinds[name]) for name in group.columns[1:]}
                    yield _pack(self._bucket(entries), entries)

        return packed.repartition("bucket").mapInPandas(rows, packed.schema)


def _token_entries(k: int, deal: Deal):
    """Packed (vertex, size, token) entries of all distinct sets of a task."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()

        def packed(sets: list[np.ndarray], vertices: list[int]) -> pd.DataFrame:
            sizes = np.array([len(s) for s in sets])
            return deal.pack({"vertex": np.repeat(np.array(vertices, np.int64), sizes),
                              "size": np.repeat(sizes, sizes).astype(np.int32), "token": np.concatenate(sets)})

        sets, vertices, held = [], [], 0
        for batch in batches:
            for tokens in shingle_sets(batch["text"], k):
                if len(tokens) > 1 and (v := _vertex(tokens)) not in seen:
                    seen.add(v)
                    sets.append(tokens)
                    vertices.append(v)
                    held += len(tokens)
                if held > BLOCK_ENTRIES:
                    yield packed(sets, vertices)
                    sets, vertices, held = [], [], 0
        if sets:
            yield packed(sets, vertices)

    return rows


def _shared_tokens(deal: Deal):
    """Entries of tokens that two or more sets hold, with the number of sets."""

    def rows(group: pd.DataFrame) -> pd.DataFrame:
        vertex, token = _unpack(group, "vertex", np.int64), _unpack(group, "token", np.uint64)
        size = _unpack(group, "size", np.int32)
        order = np.lexsort((vertex, token))
        vertex, token, size = vertex[order], token[order], size[order]
        new = np.r_[True, (np.diff(token) != 0) | (np.diff(vertex) != 0)]
        vertex, token, size = vertex[new], token[new], size[new]
        _, place, sets = np.unique(token, return_inverse=True, return_counts=True)
        sets = np.where(np.isin(token, deal.heavy), np.iinfo(np.int32).max, sets[place]).astype(np.int32)
        keep = sets > 1
        return deal.pack({"vertex": vertex[keep], "size": size[keep], "token": token[keep], "sets": sets[keep]})

    return rows


def size_bands(largest: int, percent: int) -> np.ndarray:
    """Lower bounds of size bands such that linked sets lie in the same or neighbouring bands."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(100 * bounds[-1] // percent + 1)
    return np.array([*bounds, 100 * bounds[-1] // percent + 1])


def index_keys(tokens: np.ndarray, sets: np.ndarray, size: int, percent: int, bands: np.ndarray) -> np.ndarray:
    """Index keys of a set of ``size`` tokens, of which ``tokens`` occur in other sets too.

    ``tokens`` are ordered from rare to frequent. Keys are made once for the set's own
    size band and once for the next, so that neighbouring bands meet as well.
    """
    keys = []
    band = int(np.searchsorted(bands, size, "right")) - 1
    missable = size - (percent * size + 99) // 100
    for label in (band, band + 1):
        groups = max(1, int(bands[min(label + 1, len(bands) - 1)]) // 20)
        prefix = max(0, missable + groups + 1 - (size - len(tokens)))
        salt = mix(np.array([label + 1], np.uint64))
        head, rare = tokens[:prefix], sets[:prefix] <= RARE_SETS
        keys.append(mix(head[rare] ^ salt))
        often = head[~rare]
        group = mix(often) % np.uint64(groups)
        order = np.lexsort((often, group))
        often, group = often[order], group[order]
        for step in range(1, len(often)):
            same = group[step:] == group[:-step]
            if not same.any():
                break
            keys.append(mix(mix(often[:-step][same] ^ salt) + often[step:][same]))
    return np.unique(np.concatenate(keys))


def token_parities(tokens: np.ndarray) -> np.ndarray:
    """Whether an odd number of the tokens falls into each of the hash classes, as bits of 64-bit words.

    Two sets differ in at least as many tokens as their parities differ in bits.
    """
    odd = np.bincount((mix(tokens) % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _index_rows(percent: int, bands: np.ndarray):
    """The sets that share enough tokens to have a partner, with their index keys.

    ``central`` is higher the more sets hold the set's tokens: the text that near copies stem
    from has none of the tokens that only one copy has.
    """

    def rows(group: pd.DataFrame) -> pd.DataFrame:
        vertex, token = _unpack(group, "vertex", np.int64), _unpack(group, "token", np.uint64)
        size, sets = _unpack(group, "size", np.int32), _unpack(group, "sets", np.int32)
        order = np.lexsort((token, sets, vertex))
        vertex, token, size, sets = vertex[order], token[order], size[order], sets[order]
        starts = np.flatnonzero(np.r_[True, np.diff(vertex) != 0]) if len(vertex) else []
        out = []
        for a, b in zip(starts, [*starts[1:], len(vertex)]):
            n = int(size[a])
            if 100 * (b - a) >= percent * n:
                keys = index_keys(token[a:b], sets[a:b], n, percent, bands)
                central = float(np.log2(sets[a:b]).sum() / n)
                out.append((int(vertex[a]), n, central, np.sort(token[a:b]).tobytes(),
                            token_parities(token[a:b]), keys.view(np.int64)))
        return pd.DataFrame(out, columns=["vertex", "size", "central", "tokens", "parities", "keys"])

    return rows


def _verified(pairs: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (a, b) whose sets reach the threshold; an exact comparison of the full sets."""

    @F.pandas_udf("boolean")
    def linked(x: pd.Series, y: pd.Series, m: pd.Series, n: pd.Series) -> pd.Series:
        common = np.array([len(np.intersect1d(np.frombuffer(s, np.uint64), np.frombuffer(t, np.uint64), True))
                           for s, t in zip(x, y)], np.int64)
        return pd.Series(100 * common >= percent * (m.to_numpy(np.int64) + n.to_numpy(np.int64) - common))

    sets = index.select("vertex", "size", "tokens")
    left, right = (sets.toDF(side, f"{side}_size", f"{side}_tokens") for side in "ab")
    return (pairs.distinct().join(left, "a").join(right, "b")
            .where(linked("a_tokens", "b_tokens", "a_size", "b_size")).select("a", "b"))


def _labels(links: DataFrame) -> DataFrame:
    return star_forest(links).select(F.col("hi").alias("vertex"), F.col("lo").alias("class"))


def _open_keys(keys: DataFrame, leader: str) -> DataFrame:
    """The keys' members with their key's leader; a key whose members are all in one class has nothing left to compare."""
    leads = keys.groupBy("key").agg(
        F.min("class").alias("low"), F.max("class").alias("high"),
        F.max_by(F.struct("vertex", "class", "size", "shared"), F.struct(leader, "vertex")).alias("lead"))
    return keys.join(leads.where("low < high").select("key", "lead"), "key")


def _links(index: DataFrame, percent: int) -> DataFrame:
    """Verified links (a, b) that connect exactly the sets which all links would connect."""
    reach = f"{100 + percent} * ({{}}) >= {percent} * (size + {{}}.size)"
    shared = (F.octet_length("tokens") / 8).cast("long").alias("shared")
    keys = index.select("vertex", "central", "size", shared, F.explode("keys").alias("key"))
    keys = keys.withColumn("class", F.col("vertex"))
    links = None
    for leader in ("central", "vertex"):
        keys = _open_keys(keys, leader).checkpoint()
        # A pair has at most as many common tokens as either set shares with any other.
        pairs = keys.where("class != lead.class and " + reach.format("least(shared, lead.shared)", "lead"))
        found = _verified(pairs.select(F.col("vertex").alias("a"), F.col("lead.vertex").alias("b")), index, percent)
        links = (found if links is None else links.union(found)).checkpoint()
        keys = (keys.drop("class", "lead").join(_labels(links), "vertex", "left")
                .withColumn("class", F.coalesce("class", "vertex")))
    keys = _open_keys(keys, "vertex").drop("lead").join(index.select("vertex", "parities"), "vertex").checkpoint()
    other = keys.select("key", F.struct("vertex", "class", "size", "shared", "parities").alias("other"))
    # Each parity that differs stands for at least one token that only one of the two sets has.
    apart = " + ".join(f"bit_count(parities[{i}] ^ other.parities[{i}])" for i in range(PARITY_WORDS))
    most = f"(shared + other.shared - greatest(abs(shared - other.shared), {apart})) / 2"
    pairs = keys.join(other, "key").where("class < other.class and " + reach.format(most, "other"))
    found = _verified(pairs.select(F.col("vertex").alias("a"), F.col("other.vertex").alias("b")), index, percent)
    return links.union(found).checkpoint()


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  k: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) per row of ``docs``.

    Two texts link when ``100 * |intersection| >= percent * |union|`` of their
    shingle sets; a component is what links reach, named by its smallest id. Null,
    empty and blank texts have no shingles and stay alone. Repeated rows stay repeated and
    share a component. A row with a null id is linked like any other but never names a
    component, unless no member has an id. Other columns are ignored. An empty table gives an
    empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    with lean_queries(docs.sparkSession):
        found = texts.mapInPandas(_set_rows(k), "id long, vertex long, size long, heavy boolean").checkpoint()
    sets = found.where("not heavy").drop("heavy")
    total = sets.agg(F.sum("size"), F.max("size"), F.count_distinct("vertex")).first()
    entries, largest, distinct = total[0] or 0, total[1] or 0, total[2]
    often = (found.where("heavy").groupBy("vertex").agg(F.sum("size").alias("texts"))
             .where(F.col("texts") > HEAVY_SHARE * distinct).select("vertex").collect())
    heavy = np.array([r[0] for r in often], np.int64).view(np.uint64)
    buckets = 1 + entries // BUCKET_ENTRIES
    bands = size_bands(largest, percent)
    # Kept by vertex, so that later joins move only the pairs.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = "bucket int, vertex binary, size binary, token binary"
    by_token, by_vertex = Deal(buckets, heavy), Deal(buckets, heavy, by_vertex=True)
    with lean_queries(docs.sparkSession):
        entries = by_token.finish(texts.mapInPandas(_token_entries(k, by_token), packed))
        shared = entries.groupBy("bucket").applyInPandas(_shared_tokens(by_vertex), packed + ", sets binary").checkpoint()
        index = (by_vertex.finish(shared).groupBy("bucket")
                 .applyInPandas(_index_rows(percent, bands), "vertex long, size long, central double, tokens binary, "
                                                             "parities array<long>, keys array<long>")
                 .repartition(partitions, "vertex").checkpoint())
        classes = _labels(_links(index, percent))
        named = (sets.where("vertex is not null").groupBy("vertex").agg(F.min("id").alias("id"))
                 .join(classes, "vertex", "left").withColumn("class", F.coalesce("class", "vertex")).checkpoint())
    names = named.groupBy("class").agg(F.min("id").alias("component_id"))
    names = named.join(names, "class").select("vertex", "component_id")
    with_words = sets.where("vertex is not null").join(names, "vertex")
    alone = sets.where("vertex is null").withColumn("component_id", F.col("id"))
    return with_words.unionByName(alone).select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")


def first_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        k: int = 5, percent: int = 80) -> DataFrame:
    """One row of each class of near duplicates: that with the smallest id, and rows without an id only where no other has one.

    Rows are told apart by id and text together, so copies that share an id or have none go too; of rows equal in
    both, any one stays. Texts without words all stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.withColumn("_row", F.xxhash64(id_col, text_col))
    members = similar_texts(keyed, "_row", text_col, k, percent).where("n_shingles > 0")
    members = members.groupBy("_row", "component_id").agg(F.count("*").alias("times"))
    ids = keyed.groupBy("_row").agg(F.first(id_col).alias("id"))
    members = members.join(ids, "_row").checkpoint()
    order = F.struct(F.isnull("id"), "id", "_row")
    first = members.groupBy("component_id").agg(F.min_by(F.struct("_row", "times"), order).alias("first")).select("first.*").checkpoint()
    repeated = first.where("times > 1").select("_row")
    others = members.select("_row").join(first.where("times = 1"), "_row", "left_anti")
    single = keyed.join(others, "_row", "left_anti")
    return single.unionByName(keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])).drop("_row")
