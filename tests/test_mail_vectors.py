"""Word vectors of mails, learnt in several parts."""

from quarry.plans.email import email_word_vectors


def test_every_mail_has_a_vector_when_parts_train_side_by_side(spark, tmp_path):
    # made-up mails; the last one has no known word
    rows = [(i, f"red fish number{i % 4} swims in the blue river") for i in range(30)] + [(30, "unheard")]
    spark.createDataFrame(rows, "email_id long, body string").write.parquet(str(tmp_path / "emails.parquet"))
    got = {r["email_id"]: r for r in email_word_vectors(spark, str(tmp_path), size=6, mails_per_part=8).collect()}
    assert set(got) == set(range(31)) and all(len(r["vector"]) == 6 for r in got.values())
    assert [i for i, r in got.items() if not any(r["vector"])] == [30]
