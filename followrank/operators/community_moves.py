"""Rounds in which users join the community that they share most ties with, over ties that stay where they are.

Users are dealt into segments. A segment keeps the ties of its users, and knows which of
its users each other segment has ties to. In a round, the communities' volumes are summed
up, each segment tells the others the communities of those users, and then every user
chooses. So a round moves a few numbers per user, never a row per tie.

Users with very many ties, at most ``WIDE_SHARE`` of them, belong to no segment: each
segment sums up its own users' ties to them, and their choice is made from these sums.

Communities are numbered in the order of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followrank.operators.groups import WIDE_SHARE
from followrank.session import written

# Ties of a segment, on average at most; smaller graphs have up to LEAST_SEGMENTS smaller segments.
SEGMENT_TIES = 1 << 23
LEAST_SEGMENTS = 12
SMALL_SEGMENT_TIES = 1 << 16

# Ties packed together.
PACKED_TIES = 1 << 20

_TIES, _USERS, _NEEDED, _ROUTE, _LABELS, _SUMS, _VOLUMES, _WIDE = range(8)
_ROWS = "segment int, kind int, origin int, a binary, b binary, c binary, d binary, number long"
_SCHEMA = pa.schema([("segment", pa.int32()), ("kind", pa.int32()), ("origin", pa.int32()), *((c, pa.binary()) for c in "abcd"), ("number", pa.int64())])
_LINKS = "src long, dst long, copies long"
_FOUND = "node long, name long, place long, community long"
_NO_NUMBERS = np.zeros(0, np.int64)


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as bytes. Bytes of the same weight lie together, so that small numbers take little room."""
    planes = np.ascontiguousarray(numbers, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def _unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    if not size:
        return _NO_NUMBERS
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").ravel()


def _row(segment: int, kind: int, origin: int, *arrays: np.ndarray, number: int = 0) -> dict:
    return {"segment": int(segment), "kind": kind, "origin": int(origin), "number": int(number), **{c: _pack(x) for c, x in zip("abcd", arrays)}}


def _rows(table: pa.Table, kind: int) -> list[dict]:
    """The rows of one kind, by origin."""
    found = table.filter(pa.array(table["kind"].to_numpy() == kind))
    return sorted(found.to_pylist(), key=lambda r: r["origin"])


def _joined(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([_NO_NUMBERS, *arrays])


def _segment(ids: np.ndarray, segments: int) -> np.ndarray:
    return (((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(segments)).astype(np.int64)


def _summed(first: np.ndarray, second: np.ndarray, copies: np.ndarray, add: np.ufunc = np.add) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers below 2**32 (31 bits for ``first``), in order, with their ``copies`` put together."""
    key = first << 32 | second
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    return key[starts] >> 32, key[starts] & 0xFFFFFFFF, add.reduceat(copies[order], starts) if len(key) else copies


def _by_home(communities: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of ``communities`` by the segment that sums up their volume, and where each such segment begins."""
    home = communities % segments
    order = np.argsort(home, kind="stable")
    return order, np.searchsorted(home[order], np.arange(segments + 1))


def _best(users: np.ndarray, communities: np.ndarray, ties: np.ndarray, volumes: np.ndarray, present: np.ndarray, degrees: np.ndarray, total: int) -> tuple[np.ndarray, ...]:
    """(user, gain, home, community) of the best choice of each user, from choices in order of user and community.

    ``present`` and ``degrees`` are those of the choice's user. Of equal gains the present community wins, then the last.
    """
    home = communities == present
    gain = ties - degrees.astype(float) * (volumes - np.where(home, degrees, 0)) / float(total)
    order = np.lexsort((communities, home, gain, users))
    last = order[np.flatnonzero(np.diff(users[order], append=-1))]
    return users[last], gain[last], home[last], communities[last]


@dataclass
class _Wide:
    """The users with very many ties: their ids, numbers, ties to one another, and present communities."""

    ids: np.ndarray
    places: np.ndarray = None
    turns: np.ndarray = None
    degrees: np.ndarray = None
    links: tuple[np.ndarray, np.ndarray, np.ndarray] = None
    labels: np.ndarray = None
    volumes: np.ndarray = None


def _dealt(batches: Iterator[pa.RecordBatch], segments: int, wide: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Ties (src, dst, copies) packed for the segment of src. Those of wide users are known from their other end."""

    def pack(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        src, dst, copies = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in range(3))
        kept = ~np.isin(src, wide)
        src, dst, copies = src[kept], dst[kept], copies[kept]
        segment = _segment(src, segments)
        order = np.lexsort((dst, src, segment))
        ends = np.searchsorted(segment[order], np.arange(segments + 1))
        parts = [(s, order[a:b]) for s, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
        return pa.RecordBatch.from_pylist([_row(s, _TIES, 0, np.diff(src[o], prepend=0), dst[o], copies[o]) for s, o in parts], _SCHEMA)

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= PACKED_TIES:
            yield pack(held)
            held, size = [], 0
    if size:
        yield pack(held)


def _built(key: tuple, table: pa.Table, segments: int, wide: np.ndarray, once: bool) -> pa.Table:
    """The ties of a segment by user, its users, and the users that it needs to know of each segment."""
    segment = key[0].as_py()
    packed = _rows(table, _TIES)
    src = _joined([np.cumsum(_unpack(r["a"])) for r in packed])
    dst, copies = (_joined([_unpack(r[c]) for r in packed]) for c in "bc")
    own, user = np.unique(src, return_inverse=True)
    others, other = np.unique(dst, return_inverse=True)
    of_wide = np.isin(others, wide)
    where = np.where(of_wide, segments, _segment(others, segments))
    order = np.argsort(where, kind="stable")
    known = len(others) - int(of_wide.sum())
    number = np.empty(len(others), np.int64)
    number[order] = np.arange(len(others))
    number[of_wide] = known + np.searchsorted(wide, others[of_wide])
    itself = src == dst
    user, other, copies = _summed(user, np.where(itself, 0xFFFFFFFF, number[other]), copies, np.bitwise_or if once else np.add)
    if once:
        copies = (copies & 1) + (copies >> 1)
    degree = np.bincount(user, copies, len(own)).astype(np.int64)
    between = other != 0xFFFFFFFF
    user, other, copies = user[between], other[between], copies[between]
    to_wide = other >= known
    wide_ties = np.bincount(other[to_wide] - known, copies[to_wide], len(wide)).astype(np.int64)
    rows = [_row(segment, _USERS, 0, own, degree, wide_ties, np.array([known]), number=degree.sum())]
    starts = np.flatnonzero(np.diff(user, prepend=-1))
    cuts = np.unique(starts[np.searchsorted(starts, np.arange(0, len(user), PACKED_TIES), "right") - 1]) if len(user) else _NO_NUMBERS
    for i, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(user)])):
        rows.append(_row(segment, _TIES, i, np.diff(user[a:b], prepend=0), other[a:b], copies[a:b]))
    ends = np.searchsorted(where[order], np.arange(segments + 1))
    rows += [_row(s, _NEEDED, segment, others[order[a:b]]) for s, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
    return pa.Table.from_pylist(rows, _SCHEMA)


def _routes(key: tuple, users: pa.Table, needed: pa.Table) -> pa.Table:
    """The users of a segment by id: their numbers and turns, and which of them each segment needs to know."""
    segment = key[0].as_py()
    users = users.sort_by("node")
    ids = users["node"].to_numpy()
    rows = [_row(segment, _LABELS, 0, users["place"].to_numpy(), users["turns"].to_numpy())]
    rows += [_row(segment, _ROUTE, r["origin"], np.diff(np.searchsorted(ids, _unpack(r["a"])), prepend=0)) for r in _rows(needed, _NEEDED)]
    return pa.Table.from_pylist(rows, _SCHEMA)


def _sums(segment: int, labels: np.ndarray, degree: np.ndarray, to_wide: tuple[np.ndarray, ...], segments: int, moved: int) -> list[dict]:
    """The communities of a segment's users, and what they add to the volumes and to the ties of wide users."""
    communities, index = np.unique(labels, return_inverse=True)
    volumes = np.bincount(index, degree, len(communities)).astype(np.int64)
    order, ends = _by_home(communities, segments)
    user, wide, copies = to_wide
    wide, community, copies = _summed(wide, labels[user], copies)
    wide_order, wide_ends = _by_home(community, segments)
    rows = [_row(segment, _LABELS, 0, labels, number=moved)]
    for home in range(segments):
        own, ties = order[ends[home] : ends[home + 1]], wide_order[wide_ends[home] : wide_ends[home + 1]]
        rows.append(_row(home, _SUMS, segment, np.diff(communities[own], prepend=0), volumes[own], wide[ties] << 32 | community[ties], copies[ties]))
    return rows


def _totals(key: tuple, table: pa.Table, segments: int, users: int, wide: _Wide, total: int) -> pa.Table:
    """The volumes of the communities that a segment sums up, for all who asked, and the best of them for wide users."""
    home = key[0].as_py()
    volumes = np.zeros(users // segments + 1, np.int64)
    asked = []
    for r in _rows(table, _SUMS):
        communities = np.cumsum(_unpack(r["a"])) // segments
        volumes[communities] += _unpack(r["b"])
        asked.append((r["origin"], communities))
    here = np.flatnonzero(wide.labels % segments == home)
    np.add.at(volumes, wide.labels[here] // segments, wide.degrees[here])
    rows = [_row(origin, _VOLUMES, home, volumes[communities]) for origin, communities in asked]
    if len(wide.ids):
        packed = _rows(table, _SUMS)
        pairs, copies = (_joined([_unpack(r[c]) for r in packed]) for c in "cd")
        first, second, tied = wide.links
        near = (wide.labels[second] % segments == home) & (first != second)
        user, community, ties = _summed(
            np.concatenate([pairs >> 32, first[near], here]),
            np.concatenate([pairs & 0xFFFFFFFF, wide.labels[second[near]], wide.labels[here]]),
            np.concatenate([copies, tied[near], np.zeros(len(here), np.int64)]),
        )
        best = _best(user, community, ties, volumes[community // segments], wide.labels[user], wide.degrees[user], total)
        rows.append(_row(-1, _WIDE, home, best[0], best[1].view(np.int64), best[2] << 32 | best[3]))
        rows.append(_row(-1, _VOLUMES, home, here, volumes[wide.labels[here] // segments]))
    return pa.Table.from_pylist(rows, _SCHEMA)


def _mail(key: tuple, routes: pa.Table, state: pa.Table, segments: int, turn: int) -> pa.Table:
    """What a segment tells the others: the communities, and their volumes, of the users whom they have ties to."""
    segment = key[0].as_py()
    labels = _unpack(_rows(state, _LABELS)[0]["a"])
    communities, index = np.unique(labels, return_inverse=True)
    found = np.zeros(len(communities), np.int64)
    found[_by_home(communities, segments)[0]] = _joined([_unpack(r["a"]) for r in _rows(state, _VOLUMES)])
    volumes = found[index]
    # Within two rounds everyone may move once.
    free = _unpack(_rows(routes, _LABELS)[0]["b"]) >> turn // 2 & 1 == turn % 2
    rows = [_row(segment, _LABELS, 0, labels, volumes, free)]
    for r in _rows(routes, _ROUTE):
        told, which = np.unique(index[np.cumsum(_unpack(r["a"]))], return_inverse=True)
        rows.append(_row(r["origin"], _ROUTE, segment, np.diff(communities[told], prepend=0), found[told], which))
    return pa.Table.from_pylist(rows, _SCHEMA)


def _heard(mail: pa.Table, wide: _Wide) -> tuple[np.ndarray, np.ndarray]:
    """The communities, and their volumes, of all whom a segment's users have ties to."""
    labels, volumes = [], []
    for r in _rows(mail, _ROUTE):
        which = _unpack(r["c"])
        labels.append(np.cumsum(_unpack(r["a"]))[which])
        volumes.append(_unpack(r["b"])[which])
    return _joined([*labels, wide.labels]), _joined([*volumes, wide.volumes])


def _ties(links: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for r in _rows(links, _TIES):
        yield np.cumsum(_unpack(r["a"])), _unpack(r["b"]), _unpack(r["c"])


def _started(key: tuple, links: pa.Table, routes: pa.Table, segments: int) -> pa.Table:
    """Every user of a segment as a community of their own."""
    own = _rows(links, _USERS)[0]
    known = _unpack(own["d"])[0]
    labels = _unpack(_rows(routes, _LABELS)[0]["a"])
    to_wide = [(u[v >= known], v[v >= known] - known, c[v >= known]) for u, v, c in _ties(links)]
    return pa.Table.from_pylist(_sums(key[0].as_py(), labels, _unpack(own["b"]), tuple(_joined(x) for x in (zip(*to_wide) if to_wide else ([], [], []))), segments, 0), _SCHEMA)


def _chosen(key: tuple, links: pa.Table, mail: pa.Table, segments: int, wide: _Wide, total: int) -> pa.Table:
    """The communities of a segment's users after each has chosen the best one."""
    own, told = _rows(links, _USERS)[0], _rows(mail, _LABELS)[0]
    degree, known = _unpack(own["b"]), _unpack(own["d"])[0]
    labels, volumes, free = (_unpack(told[c]) for c in "abc")
    near, near_volumes = _heard(mail, wide)
    new, to_wide = labels.copy(), []
    for user, other, copies in _ties(links):
        here = np.unique(user)
        first, second = np.concatenate([user, here]), np.concatenate([near[other], labels[here]])
        # All choices of one community give the same volume.
        order = np.argsort(first << 32 | second, kind="stable")
        first, second = first[order], second[order]
        starts = np.flatnonzero(np.diff(first << 32 | second, prepend=-1))
        ties = np.add.reduceat(np.concatenate([copies, np.zeros(len(here), np.int64)])[order], starts)
        volume = np.concatenate([near_volumes[other], volumes[here]])[order][starts]
        first, second = first[starts], second[starts]
        moving, _, _, community = _best(first, second, ties, volume, labels[first], degree[first], total)
        new[moving] = np.where(free[moving] == 1, community, labels[moving])
        to_wide.append((user[other >= known], other[other >= known] - known, copies[other >= known]))
    found = tuple(_joined(x) for x in (zip(*to_wide) if to_wide else ([], [], [])))
    return pa.Table.from_pylist(_sums(key[0].as_py(), new, degree, found, segments, (new != labels).sum()), _SCHEMA)


def _merged(key: tuple, links: pa.Table, mail: pa.Table, wide: _Wide) -> pa.Table:
    """The ties of a segment's users as ties between their communities."""
    own, told = _rows(links, _USERS)[0], _rows(mail, _LABELS)[0]
    inner, known = _unpack(own["b"]), _unpack(own["d"])[0]
    labels = _unpack(told["a"])
    near, _ = _heard(mail, wide)
    found = []
    for user, other, copies in _ties(links):
        inner = inner - np.bincount(user, copies, len(inner)).astype(np.int64)
        back = other >= known
        src, dst = labels[user], near[other]
        found.append(_summed(np.concatenate([src, dst[back]]), np.concatenate([dst, src[back]]), np.concatenate([copies, copies[back]])))
    # What a user's ties to others leave of their degree are ties inside.
    found.append((labels[inner > 0], labels[inner > 0], inner[inner > 0]))
    return pa.table(dict(zip(("src", "dst", "copies"), _summed(*(_joined(x) for x in zip(*found))))))


def _placed(users: pa.Table, state: pa.Table) -> pa.Table:
    """The users of a segment with their communities."""
    users = users.sort_by("node").select(["node", "name", "place"])
    return users.append_column("community", pa.array(_unpack(_rows(state, _LABELS)[0]["a"])))


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, segment) of every user of the segments."""
    for batch in batches:
        for r in batch.to_pylist():
            ids = _unpack(r["a"])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.full(len(ids), r["segment"], np.int32))], ["node", "segment"])


def _know_wide(wide: _Wide, ties: DataFrame, users: DataFrame, own: DataFrame, once: bool) -> None:
    """Fill in what is known of the wide users before the first round."""
    count = len(wide.ids)
    wide.places = wide.turns = wide.degrees = wide.labels = wide.volumes = _NO_NUMBERS
    wide.links = (_NO_NUMBERS,) * 3
    if not count:
        return
    rows = users.filter("segment < 0").orderBy("node").select("place", "turns").collect()
    wide.places, wide.turns = (np.array([r[c] for r in rows], np.int64) for c in ("place", "turns"))
    wide.labels = wide.places
    ids = ties.sparkSession.createDataFrame([(i,) for i in wide.ids.tolist()], "id long")
    copies = F.bit_count(F.bit_or("copies")) if once else F.sum("copies")
    both = ties.join(F.broadcast(ids.withColumnRenamed("id", "src")), "src").join(F.broadcast(ids.withColumnRenamed("id", "dst")), "dst")
    links = both.groupBy("src", "dst").agg(copies.alias("copies")).collect()
    first, second = (np.searchsorted(wide.ids, np.array([r[c] for r in links], np.int64)) for c in ("src", "dst"))
    wide.links = first, second, np.array([r["copies"] for r in links], np.int64)
    wide.degrees = np.bincount(first, wide.links[2], count).astype(np.int64)
    for r in own.select("c").collect():
        wide.degrees = wide.degrees + _unpack(r["c"])


def _wide_choice(rows: list, wide: _Wide, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """The volumes of the wide users' communities, and the communities that they choose, from the best of each segment."""
    volumes = np.zeros(len(wide.ids), np.int64)
    for r in rows:
        if r["kind"] == _VOLUMES:
            volumes[_unpack(r["a"])] = _unpack(r["b"])
    user, gain, choice = (_joined([_unpack(r[c]) for r in rows if r["kind"] == _WIDE]) for c in "abc")
    order = np.lexsort((choice, gain.view(float), user))
    last = order[np.flatnonzero(np.diff(user[order], append=-1))]
    free = wide.turns >> turn // 2 & 1 == turn % 2
    return volumes, np.where(free, choice[last] & 0xFFFFFFFF, wide.labels)


def _numbered(nodes: DataFrame, rounds: int) -> tuple[DataFrame, int]:
    """``nodes`` (node, name, segment) with their ``place`` in the order of ``node``, and how many there are.

    Bit k of ``turns`` tells in which one of the rounds 2k and 2k + 1 a node may move.
    """
    turns = sum((F.shiftleft(F.pmod(F.xxhash64("name", F.lit(k)), F.lit(2)), k) for k in range((rounds + 1) // 2)), F.lit(0).cast("long"))
    ordered = nodes.repartitionByRange("node").sortWithinPartitions("node").select("*", turns.alias("turns"), F.monotonically_increasing_id().alias("at"))
    saved = written(ordered, "community-nodes")
    part = F.shiftright("at", 33)
    sizes = saved.groupBy(part.alias("part")).count().orderBy("part").collect()
    before = np.cumsum([0, *(r["count"] for r in sizes)]).tolist()
    starts = saved.sparkSession.createDataFrame([(r["part"], b) for r, b in zip(sizes, before)], "part long, before long")
    place = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)
    return saved.withColumn("part", part).join(F.broadcast(starts), "part").select("node", "name", "segment", "turns", place.alias("place")), before[-1]


def settled_communities(ties: DataFrame, names: DataFrame | None, rounds: int, hot_chunk: int) -> tuple[DataFrame, DataFrame, int]:
    """Let the ends of ``ties`` move until nobody gains by it, or for ``rounds`` rounds.

    ``ties`` (src, dst, copies) holds every tie from both ends. Without ``names`` the ends are
    user ids, a tie may come repeatedly, and ``copies`` is 1 for a follow and 2 for the same
    follow from its other end. ``names`` (node, name) gives the user ids of other ends.

    Returns (node, name, place, community), the ties between communities (src, dst, copies),
    and the number of ends. A community is the ``place`` of one of its members.
    """
    spark, once = ties.sparkSession, names is None
    rows = ties.count()
    limit = max(hot_chunk, rows // WIDE_SHARE)
    ids = sorted(r["src"] for r in ties.groupBy("src").count().filter(F.col("count") > limit).collect()) if rows > limit else []
    wide = _Wide(np.array(ids, np.int64))
    segments = max(1, -(-rows // SEGMENT_TIES), min(LEAST_SEGMENTS, rows // SMALL_SEGMENT_TIES))
    partitions = max(segments, int(spark.conf.get("spark.sql.shuffle.partitions")))

    every = spark.range(segments).select(F.col("id").cast("int").alias("segment")).selectExpr(
        "segment", f"{_USERS} AS kind", "0 AS origin", *(f"CAST(NULL AS binary) AS {c}" for c in "abcd"), "0L AS number"
    )
    dealt = ties.select("src", "dst", F.col("copies").cast("long")).mapInArrow(lambda b: _dealt(b, segments, wide.ids), _ROWS).unionByName(every)
    links = dealt.groupBy("segment").applyInArrow(lambda k, t: _built(k, t, segments, wide.ids, once), _ROWS)
    links = links.repartition(partitions, "segment").persist(StorageLevel.MEMORY_AND_DISK)

    def nodes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids = _unpack(r["a"])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.full(len(ids), r["segment"], np.int32))], ["node", "segment"])

    own = links.filter(F.col("kind") == _USERS)
    nodes = own.select("segment", "a").mapInArrow(_nodes, "node long, segment int")
    if ids:
        nodes = nodes.unionByName(spark.createDataFrame([(i, -1) for i in ids], "node long, segment int"))
    users, number = _numbered(nodes.withColumn("name", F.col("node")) if once else nodes.join(names, "node"), rounds)
    needed = links.filter(F.col("kind") == _NEEDED).unionByName(every)
    routes = users.filter("segment >= 0").groupBy("segment").cogroup(needed.groupBy("segment")).applyInArrow(_routes, _ROWS)
    routes = routes.repartition(partitions, "segment").persist(StorageLevel.MEMORY_AND_DISK)

    _know_wide(wide, ties, users, own, once)
    total = own.agg(F.sum("number")).first()[0] + int(wide.degrees.sum())

    def by_segment(left: DataFrame, right: DataFrame):
        return left.groupBy("segment").cogroup(right.groupBy("segment"))

    def mail(state: DataFrame, totals: DataFrame, turn: int) -> DataFrame:
        told = state.filter(F.col("kind") == _LABELS).unionByName(totals.filter("segment >= 0"))
        return by_segment(routes, told).applyInArrow(lambda k, r, s: _mail(k, r, s, segments, turn), _ROWS)

    def totals_of(state: DataFrame) -> DataFrame:
        now = replace(wide)
        sums = state.filter(F.col("kind") == _SUMS).groupBy("segment")
        totals = sums.applyInArrow(lambda k, t: _totals(k, t, segments, number, now, total), _ROWS)
        return written(totals, "community-volumes") if ids else totals

    state = written(by_segment(links, routes).applyInArrow(lambda k, a, b: _started(k, a, b, segments), _ROWS), "communities")
    still = 0
    for t in range(rounds):
        totals = totals_of(state)
        chosen = wide.labels
        if ids:
            wide.volumes, chosen = _wide_choice(totals.filter("segment < 0").collect(), wide, t)
        now = replace(wide)
        state = written(
            by_segment(links, mail(state, totals, t)).applyInArrow(lambda k, a, b: _chosen(k, a, b, segments, now, total), _ROWS), "communities"
        )
        moved = state.agg(F.sum("number")).first()[0] + int((chosen != wide.labels).sum())
        wide.labels = chosen
        still = still + 1 if not moved else 0
        if still == 2:
            break

    now = replace(wide)
    merged = by_segment(links, mail(state, totals_of(state), 0)).applyInArrow(lambda k, a, b: _merged(k, a, b, now), _LINKS)
    found = by_segment(users.filter("segment >= 0"), state.filter(F.col("kind") == _LABELS)).applyInArrow(_placed, _FOUND)
    if ids:
        first, second, copies = wide.links
        between = zip(wide.labels[first].tolist(), wide.labels[second].tolist(), copies.tolist())
        merged = merged.unionByName(spark.createDataFrame([*between], _LINKS))
        places = spark.createDataFrame([*zip(wide.places.tolist(), wide.labels.tolist())], "place long, community long")
        found = found.unionByName(users.join(F.broadcast(places), "place").select("node", "name", "place", "community"))
    merged = written(merged.groupBy("src", "dst").agg(F.sum("copies").alias("copies")), "merged-links")
    found = written(found, "community-members")
    links.unpersist()
    routes.unpersist()
    return found, merged, number
