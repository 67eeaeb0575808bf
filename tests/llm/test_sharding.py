import random
import zlib

from tests.llm.conftest import ODD

from feedloom.llm.sharding import best_fit_decreasing, even_shards, shard_documents


def plain_best_fit(sizes, capacity):
    rooms, placed = [], []
    for size in sizes:
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= size]
        if not fitting:
            rooms.append(capacity)
            fitting = [(capacity, len(rooms) - 1)]
        room, i = min(fitting)
        rooms[i] = room - size
        placed.append(i)
    return placed


def test_the_tree_finds_the_tightest_shard():
    rng = random.Random(3)
    for _ in range(50):
        sizes = sorted((rng.randint(1, 60) for _ in range(rng.randint(0, 200))), reverse=True)
        assert best_fit_decreasing(sizes, 64) == plain_best_fit(sizes, 64)


def test_shards_are_even_beside_one_huge_group():
    rng = random.Random(4)
    sizes = sorted([400_000, *(rng.randint(1, 300) for _ in range(4000))], reverse=True)
    loads = [0] * 24
    for size, shard in zip(sizes, even_shards(sizes, 24), strict=True):
        loads[shard] += size
    assert loads[0] == 400_000
    assert max(loads[1:]) - min(loads[1:]) < 0.03 * max(loads[1:])
    assert even_shards([], 24) == []
    assert sorted(even_shards([5, 5, 5], 24)) == [0, 1, 2]


def test_documents_get_gapless_slots_and_copies_stay_together(table, no_docs):
    # Made-up rows: a text with many copies among many short ones.
    rows = ODD + [(i, "copied text " * 20, "en", "a") for i in range(100, 400)] + [(i, f"text {i % 700}", "en", "a") for i in range(400, 2000)]
    found = shard_documents(table(rows), 6).collect()
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in found) == sorted(
        (i or 0, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in rows
    )
    slots, shards_of = {}, {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
        shards_of.setdefault((r.size, r.text_crc32), set()).add(r.shard)
    assert set(slots) <= set(range(6))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards_of.values())
    assert shard_documents(no_docs, 6).collect() == []
