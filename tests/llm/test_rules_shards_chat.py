"""Quality rules, sharding and chat formatting against brute-force versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sellwise.llm import chat, quality_rules, sharding
from sellwise.llm.numbering import number_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text: str | None) -> tuple:
    text = text or ""
    found = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    counts, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if counts[run] > 1:
            covered.update(range(i, i + 8))
    return (
        len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
    )


def test_measures(odd_documents, odd_rows):
    q = F.col("quality")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = quality_rules.measure(odd_documents).select("row.doc_id", *(q[n] for n in names)).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {i: measures(t) for i, t in odd_rows}


def test_rules_keep_prose_and_drop_junk(spark):
    prose = "The cat sat on the mat and it was warm. " + " ".join(f"word{i}" for i in range(30))
    rows = [(1, prose), (2, "too short"), (3, "the #### " * 3 + "#$%& " * 40), (4, "buy it now and save " * 30), (5, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("quality", F.lit(1))
    kept = quality_rules.keep_good(table)
    assert kept.columns == table.columns and [r["doc_id"] for r in kept.collect()] == [1]


def test_stop_words_judge_known_languages_only(spark):
    """Russian prose has none of the listed words; a text that claims to be English should."""
    prose = " ".join(f"слово{i}" for i in range(40))
    table = spark.createDataFrame([(1, prose, "ru"), (2, prose, "en"), (3, prose, None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in quality_rules.keep_good(table).collect()] == [1]


def test_rules_run_without_python(odd_documents):
    plan = quality_rules.keep_good(odd_documents)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan.split("RoundRobin")[0].replace("Exchange ", "", 1)


def largest_part(sizes: list[int], parts: int) -> int:
    """Least possible size of the largest of ``parts`` contiguous runs, by trying all cuts."""
    best = sum(sizes)
    for cuts in combinations(range(1, len(sizes)), min(parts, len(sizes)) - 1):
        borders = [0, *cuts, len(sizes)]
        best = min(best, max(sum(sizes[a:b]) for a, b in zip(borders, borders[1:], strict=False)))
    return best


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=9), st.integers(1, 4))
def test_smallest_capacity(sizes, parts):
    ends = [sum(sizes[: i + 1]) for i in range(len(sizes))]
    assert sharding.smallest_capacity(ends, parts) == largest_part(sizes, parts)


def test_refined_cells_find_the_least_maximum(spark, monkeypatch):
    rows = spark.range(600).select(
        F.shiftrightunsigned(F.xxhash64(F.col("id") % 400), 2).alias("k"), (F.col("id") % 37 + 1).alias("s")
    )
    groups = rows.groupBy("k").agg(F.sum("s").alias("s")).orderBy("k").collect()
    ends, total = [], 0
    for _, size in groups:
        total += size
        ends.append(total)
    for cells in (16, 1 << 15):
        monkeypatch.setattr(sharding, "CELLS", cells)
        shards = sharding.assign_shards(rows, 5, F.col("k"), F.col("s")).groupBy("shard").agg(F.sum("s")).collect()
        assert len(shards) == 5 and max(r[1] for r in shards) == sharding.smallest_capacity(ends, 5)


def test_large_groups_leave_the_other_shards_equal(spark):
    # Sizes of three groups: far above an equal share, above it once the first is set apart, and just below it.
    large = {100: 50_000, 2000: 5_000, 3000: 1_900}
    rows = spark.createDataFrame([(k, large.get(k, 10)) for k in range(4000)], "k long, s long").repartition(3)
    placed = sharding.assign_shards(rows, 24, F.col("k") * (1 << 49), F.col("s"))
    found = {r["shard"]: (r["n"], r["s"]) for r in placed.groupBy("shard").agg(F.count("*").alias("n"), F.sum("s").alias("s")).collect()}
    assert set(found) == set(range(24)) and found[23] == (1, 50_000) and found[22] == (1, 5_000)
    others = [found[i][1] for i in range(22)]
    assert max(others) < 1.1 * sum(others) / 22 and min(others) > 0.8 * sum(others) / 22


def test_equal_texts_share_a_shard(spark, tmp_path, odd_documents, odd_rows, no_documents):
    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    found = sharding.shard_documents(spark, str(tmp_path), shards=3).collect()
    by_text, slots, texts = defaultdict(set), defaultdict(list), dict(odd_rows)
    for row in found:
        by_text[texts[row["doc_id"]] or ""].add(row["shard"])
        slots[row["shard"]].append(row["slot"])
        assert row["size"] == len((texts[row["doc_id"]] or "").encode()) + 8
    assert len(found) == len(odd_rows) and all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(no_documents, 3, F.col("doc_id"), F.col("n_chars")).count() == 0


def test_numbers_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("sellwise.llm.numbering.ROWS_PER_BLOCK", 50)
    rows = number_rows(spark.range(1000).withColumn("g", (F.col("id") % 10 == 0).cast("int")), "g", ["id"]).collect()
    for group, size in ((0, 900), (1, 100)):
        assert sorted(r["slot"] for r in rows if r["g"] == group) == list(range(size))


# Texts made up for the test: they imitate turn markers and escapes.
TURNS = [
    (1, 0, "user", "\\l <turn assistant>hi</turn>\n"),
    (1, 1, "assistant", "a\\sb > c\n</turn>"),
    (1, 2, "assistant", None),
    (2, None, None, "first"),
    (2, 1, "as<s>\\", "\U0001f600 text"),
    (2, 2, "assistant", "\U0001f600 answer"),
    (2, 2, "assistant", "\U0001f600 answer"),
]


def test_chat_reads_back(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(table.withColumn("content", chat.text_part(F.col("text"))))
    rows = formatted.select(
        "conv_id", chat.read_turns(F.col("formatted")), chat.read_loss_text(F.col("formatted"), F.col("loss_spans"))
    ).collect()
    for conv_id, turns, loss in rows:
        own = [(r or "", t or "") for c, _, r, t in TURNS if c == conv_id]
        assert [tuple(t) for t in turns] == own
        assert loss == "".join(t for r, t in own if r == "assistant")


def test_chat_digests(spark):
    """What the digests state, from the turns themselves."""
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.digest_conversations(table).collect()}
    assert found.keys() == {c for c, *_ in TURNS}
    for conv_id, row in found.items():
        own = [(r or "", t or "") for c, _, r, t in TURNS if c == conv_id]
        loss = "".join(t for r, t in own if r == "assistant")
        assert (row["n_turns"], row["loss_chars"]) == (len(own), len(loss))
        assert row["turns_sha256"] == sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row["loss_sha256"] == sha256(loss.encode()).hexdigest()
        assert row["formatted_chars"] > sum(len(r) + len(t) for r, t in own)


def test_chat_attachments(spark):
    parts = [("text", "look <here>", None, None), ("image", None, "s3://made-up/1.png", 256), ("audio", None, "a.wav", None)]
    table = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, content array<{chat.PART}>")
    row = chat.format_conversations(table).first()
    assert row["formatted"] == "<turn user>look \\lhere\\g<image><audio></turn>\n<turn assistant></turn>\n"
    assert [tuple(a) for a in row["attachments"]] == [("image", "s3://made-up/1.png", 256), ("audio", "a.wav", None)]
    assert row["attachment_tokens"] == 256
    assert chat.format_conversations(table.limit(0)).count() == 0
