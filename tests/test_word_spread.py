"""Students per word and month, against exact sets of made-up students."""
import random
from collections import defaultdict
from datetime import date, datetime, timezone

from twinscan.plans.word_spread import add_students, students_to_date, word_spread

SCHEMA = "word string, month date, student string"


def made_up_uses():
    rng = random.Random(6)
    months = [date(2020, m, 1) for m in (1, 2, 3, 5)]
    uses = [("for", rng.choice(months), f"s{rng.randrange(9_000)}") for _ in range(20_000)]
    uses += [(f"w{rng.randrange(40)}", rng.choice(months), f"s{rng.randrange(60)}") for _ in range(2_000)]
    return [*uses, ("late", date(2019, 12, 1), "s1"), (None, months[0], "s1"), ("x", None, "s1"), ("x", months[0], None)]


def test_counts_to_date_match_exact_sets(spark, tmp_dir):
    uses = made_up_uses()
    held = defaultdict(set)
    for word, month, student in uses:
        if word and month and student:
            held[word, month].add(student)
    store = f"{tmp_dir}/sketches"
    for month in sorted({m for _, m in held}, reverse=True):
        add_students(spark.createDataFrame([u for u in uses if u[1] == month], SCHEMA), store)
    rows = students_to_date(spark.read.parquet(store)).collect()
    assert {(r.word, r.month) for r in rows} == set(held)
    for r in rows:
        to_date = set().union(*(s for (word, month), s in held.items() if word == r.word and month <= r.month))
        assert abs(r.n_authors - len(held[r.word, r.month])) <= 0.1 * len(held[r.word, r.month])
        assert abs(r.n_authors_to_date - len(to_date)) <= 0.1 * len(to_date)
    # a month that is added again changes nothing
    add_students(spark.createDataFrame([u for u in uses if u[1] == date(2020, 2, 1)], SCHEMA), store)
    assert sorted(students_to_date(spark.read.parquet(store)).collect()) == sorted(rows)


def test_months_in_several_runs(spark, tmp_dir):
    at = [datetime(2020, 1, 31, 23, 30, tzinfo=timezone.utc), datetime(2020, 2, 1, tzinfo=timezone.utc), None]
    files = [(i, "put", f"in/{i}.py", 1, at[0], at[0], len(text), bytearray(text.encode()))
             for i, text in enumerate(["red fox", "red\nhen", "fox", "red red", "owl"])]
    spark.createDataFrame(files, "upload_id long, action string, path string, assignment_id long, modified_at timestamp, "
                                 "received_at timestamp, length long, content binary").write.parquet(f"{tmp_dir}/uploads.parquet")
    owners = [(0, "ann", at[0]), (1, "bob", at[1]), (2, "ann", at[1]), (3, "ann", at[1]), (3, "ann", at[1]), (4, "cem", at[2])]
    spark.createDataFrame(owners, "submission_id long, student string, submitted_at timestamp").write.parquet(
        f"{tmp_dir}/submissions.parquet")
    january, february = date(2020, 1, 1), date(2020, 2, 1)
    expected = [("fox", january, 1, 1), ("fox", february, 1, 1), ("hen", february, 1, 1),
                ("red", january, 1, 1), ("red", february, 2, 2)]
    assert sorted(map(tuple, word_spread(spark, tmp_dir).collect())) == expected
    word_spread(spark, tmp_dir, f"{tmp_dir}/store", [january])
    assert sorted(map(tuple, word_spread(spark, tmp_dir, f"{tmp_dir}/store", [february]).collect())) == expected
