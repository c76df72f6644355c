"""The filter audit against filters applied one after the other.  The documents are made up for the tests."""

import random
import re
from itertools import permutations

from tallyspark.llm.filter_audit import count_failures, filter_orders

SCHEMA = "doc_id long, text string, source string, part string, n string"
LABELS = "doc_id long, quality int, toxic int"


def failures(rows):
    """The filters that each (doc_id, text, source) fails, copies judged over all rows."""
    least = {}
    for i, text, _ in rows:
        least[text or ""] = min(i, least.get(text or "", i))
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
               "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
               "E": least[text] < i}


def expected(rows, labels):
    failed = list(failures(rows))
    result, shapley = {}, {}
    for part in {s or "" for _, _, s in rows}:
        mine = [(i, f) for (i, _, s), f in zip(rows, failed) if (s or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if f[name]]
                left = [(i, f) for i, f in left if not f[name]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                result[part, "".join(order), step] = (
                    len(left), len(gone), sum(f[name] for _, f in mine) - len(gone),
                    sum(f[name] and sum(f.values()) == 1 for _, f in mine),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone))
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in result.items()}


def _found(frame):
    return {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
            for r in frame.collect()}


def test_orders_equal_filters_applied_in_turn(spark, out_dir):
    rng = random.Random(4)
    texts = [None, "", " \n", "short", "É" * 3 + "A", "x " * 300, "# heading"]
    for _ in range(25):
        words = [f"w{rng.randrange(rng.choice([40, 900]))}" for _ in range(rng.choice([199, 200, 260]))]
        texts.append(" ".join(words) + rng.choice(["", "", " $5", " ABCDEFGHIJ" * 4]))
    rows = [(i, rng.choice(texts), rng.choice(["web", "books", "", None])) for i in rng.sample(range(1000), 160)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, _, _ in rng.sample(rows, 90)}
    # Smaller ids arrive in later files as often as in earlier ones.
    spark.createDataFrame([(*row, "p", "n") for row in rows], SCHEMA).repartition(9).write.parquet(f"{out_dir}/documents.parquet")
    marked = spark.createDataFrame([(i, *marks) for i, marks in labels.items()], LABELS)
    for batches in (1, 4):
        counts = count_failures(spark, f"{out_dir}/documents.parquet", marked, batches)
        assert _found(filter_orders(counts)) == expected(rows, labels)


def test_empty_table_missing_ids_and_repeated_rows(spark, out_dir):
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (None, 1, 1)], LABELS)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{out_dir}/empty.parquet")
    assert filter_orders(count_failures(spark, f"{out_dir}/empty.parquet", labels)).count() == 0
    rows = [(None, "a", "s", "", ""), (3, "a", "s", "", ""), (1, "b", "s", "", ""), (1, "b", "s", "", ""), (None, "c", "s", "", "")]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{out_dir}/odd.parquet")
    found = sorted((r.failed, r.good, r.n) for r in count_failures(spark, f"{out_dir}/odd.parquet", labels).collect())
    assert found == [(1, False, 2), (1, True, 1), (17, False, 1), (17, True, 1)]
