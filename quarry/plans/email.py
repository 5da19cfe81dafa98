"""Mail text preparation and the spam filter.

Text flows through Catalyst regular expressions (masking, splitting) and one
vectorised pandas UDF (the Porter stemmer). Splits hash the email id, so they
are repeatable on any engine. Vocabularies are aggregates over tokens and are
applied with an exact ``CountVectorizerModel``, so features are computed in
the JVM for every email in parallel.
"""

from __future__ import annotations

import json
import math
import os

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LinearSVCModel,
                                       LogisticRegression, LogisticRegressionModel, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.feature import CountVectorizerModel, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import md5_int
from quarry.functions.porter import stemmed
from quarry.functions.text import mask_entities, split_tokens
from quarry.operators.ranking import distributed_row_number, global_top_k
from quarry.session import TEXT_ROWS, right_sized, scratch_path
from quarry.sources.tables import read_table

LABELS = ("spam", "ham")
VOCAB_SKIP_TOP = 25
VOCAB_MIN_COUNT = 100


def distinct_emails(spark: SparkSession, base: str) -> DataFrame:
    """One row per email_id (a delivery twice carries identical values)."""
    return read_table(spark, base, "emails").dropDuplicates(["email_id"])


def normalized_label(label: Column) -> Column:
    l = F.lower(F.trim(label))
    return F.when(l.isin(*LABELS), l)


def email_mask_entities(spark: SparkSession, base: str) -> DataFrame:
    return distinct_emails(spark, base).select("email_id", mask_entities(F.col("body")).alias("masked"))


def token_arrays(emails: DataFrame, text: Column) -> DataFrame:
    """``tokens``: stemmed tokens of the masked text, in order."""
    return emails.withColumn("tokens", stemmed(split_tokens(mask_entities(text))))


def email_tokens(spark: SparkSession, base: str) -> DataFrame:
    arr = token_arrays(distinct_emails(spark, base), F.col("body"))
    return arr.select("email_id", F.posexplode("tokens").alias("pos", "token")).select(
        "email_id", F.col("pos").cast("int"), "token")


def vocabulary(tokens: DataFrame, skip_top: int = VOCAB_SKIP_TOP, min_count: int = VOCAB_MIN_COUNT) -> DataFrame:
    """Tokens ranked by count (ties by token), the top ``skip_top`` skipped, counts above ``min_count`` kept."""
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    ranked = distributed_row_number(counts, [], [F.desc("count"), F.asc("token")], "__r")
    kept = ranked.filter((F.col("__r") > skip_top) & (F.col("count") > min_count))
    return kept.select((F.col("__r") - skip_top).cast("int").alias("word_id"), "token",
                       F.col("count").cast("bigint"))


def email_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return vocabulary(email_tokens(spark, base))


def email_word_presence(spark: SparkSession, base: str) -> DataFrame:
    tokens = email_tokens(spark, base)
    vocab = vocabulary(tokens)
    counts = tokens.groupBy("email_id", "token").agg(F.count(F.lit(1)).cast("int").alias("n"))
    return counts.join(vocab, "token").select("email_id", "word_id", "n")


# ---------------------------------------------------------------------------
# Labelled mail: splits and balancing


def labelled(spark: SparkSession, base: str) -> DataFrame:
    e = distinct_emails(spark, base).withColumn("label", normalized_label(F.col("label")))
    return e.filter(F.col("label").isNotNull())


def stratified_hash_split(df: DataFrame, key: str, label: str, train_share: float = 0.8,
                          folds: int = 10) -> DataFrame:
    """Within each label, order by H(key text) then key: first ceil(share * n) train; fold = position mod k."""
    h = df.withColumn("__h", md5_int(F.col(key).cast("string")))
    ranked = distributed_row_number(h, [label], [F.col("__h"), F.col(key)], "__pos")
    n = ranked.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    ranked = ranked.join(F.broadcast(n), label)
    return ranked.withColumn("split", F.when(F.col("__pos") <= F.ceil(F.lit(train_share) * F.col("__n")), "train")
                             .otherwise("test")) \
        .withColumn("fold", ((F.col("__pos") - 1) % folds).cast("int")).drop("__h", "__pos", "__n")


def email_split(spark: SparkSession, base: str) -> DataFrame:
    return stratified_hash_split(labelled(spark, base).select("email_id", "label"), "email_id", "label").select(
        "email_id", "label", "split", "fold")


def email_balance_classes(spark: SparkSession, base: str) -> DataFrame:
    """Every email of the smaller class and as many of the larger class, smallest hash first."""
    lab = labelled(spark, base).select("email_id", "label")
    counts = {r["label"]: r["n"] for r in lab.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return lab.limit(0)
    m = min(counts.values())
    ranked = distributed_row_number(lab.withColumn("__h", md5_int(F.col("email_id").cast("string"))), ["label"],
                                    [F.col("__h"), F.col("email_id")], "__pos")
    return ranked.filter(F.col("__pos") <= m).select("email_id", "label")


def email_exclusive_terms(spark: SparkSession, base: str) -> DataFrame:
    lab = labelled(spark, base)
    toks = token_arrays(lab, F.col("body")).select("label", F.explode("tokens").alias("token"))
    g = toks.groupBy("token").agg(F.count_if(F.col("label") == "spam").alias("spam_n"),
                                  F.count_if(F.col("label") == "ham").alias("ham_n"))
    side = F.when(F.col("ham_n") == 0, "spam").when(F.col("spam_n") == 0, "ham").otherwise("both")
    return g.select("token", side.alias("side"), F.col("spam_n").cast("bigint"), F.col("ham_n").cast("bigint"))


# ---------------------------------------------------------------------------
# TF-IDF and style features


TERM_PATTERN = r"[\p{L}\p{Nd}_]{2,}"
WORD_PATTERN = r"[\p{L}\p{Nd}']+"


def tfidf(docs: DataFrame, key: str, text: Column) -> DataFrame:
    """Smoothed TF-IDF with unit-length rows: w = tf * (ln((1 + n) / (1 + df)) + 1)."""
    terms = docs.select(key, F.explode(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)).alias("term"))
    tf = terms.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))
    n = docs.count()
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    w = tf.join(df_, "term").withColumn(
        "w", F.col("tf") * (F.log((F.lit(1.0) + F.lit(n)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(key)))
    return w.select(key, "term", (F.col("w") / norm).alias("weight"))


def email_tfidf(spark: SparkSession, base: str) -> DataFrame:
    return tfidf(distinct_emails(spark, base), "email_id", F.lower(F.col("body")))


def email_stylometry(spark: SparkSession, base: str) -> DataFrame:
    e = distinct_emails(spark, base)
    words = F.regexp_extract_all(F.coalesce(F.col("body"), F.lit("")), F.lit(WORD_PATTERN), 0)
    pieces = F.split(F.coalesce(F.col("body"), F.lit("")), r"[.!?]+", -1)
    sentences = F.size(F.filter(pieces, lambda p: p.rlike(WORD_PATTERN)))
    s = e.select("email_id", words.alias("w"), sentences.alias("s"))
    nw = F.size("w")
    total_len = F.aggregate("w", F.lit(0), lambda acc, x: acc + F.length(x))
    uniq = F.size(F.array_distinct("w"))
    return s.select("email_id", nw.cast("int").alias("words"), uniq.cast("int").alias("unique_words"),
                    F.when(nw > 0, total_len / nw).alias("mean_word_len"),
                    F.when(nw > 0, uniq / nw).alias("ttr"),
                    F.when(F.col("s") > 0, nw / F.col("s")).alias("words_per_sentence"))


# ---------------------------------------------------------------------------
# The spam filter


def mail_text(emails: DataFrame) -> Column:
    return F.concat(F.coalesce(F.col("subject"), F.lit("")), F.lit(" "), F.col("body"))


def prepared_mail(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct email with normalised label, split (train, test, unlabelled) and stemmed tokens."""
    e = distinct_emails(spark, base).withColumn("label", normalized_label(F.col("label")))
    split = stratified_hash_split(e.filter(F.col("label").isNotNull()).select("email_id", "label"),
                                  "email_id", "label").select("email_id", "split")
    e = e.join(split, "email_id", "left").withColumn("split", F.coalesce("split", F.lit("unlabelled")))
    return token_arrays(e, mail_text(e)).select("email_id", "label", "split", "tokens")


def train_vocabulary(mail: DataFrame, min_docs: int = 2) -> list[str]:
    """Tokens present in at least ``min_docs`` training emails, most frequent first (ties by token)."""
    train = mail.filter(F.col("split") == "train").select("email_id", F.explode(F.array_distinct("tokens"))
                                                           .alias("token"))
    docs = train.groupBy("token").agg(F.count(F.lit(1)).alias("d")).filter(F.col("d") >= min_docs)
    return [r["token"] for r in docs.orderBy(F.desc("d"), F.asc("token")).collect()]


def featurize(mail: DataFrame, vocab: list[str]) -> DataFrame:
    cv = CountVectorizerModel.from_vocabulary(vocab or ["<none>"], inputCol="tokens", outputCol="features",
                                              binary=True)
    return cv.transform(mail).withColumn("y", (F.col("label") == "spam").cast("double"))


def _spam_fit(spark: SparkSession, base: str):
    mail = prepared_mail(spark, base).cache()
    vocab = train_vocabulary(mail)
    feats = right_sized(featurize(mail, vocab), TEXT_ROWS)
    return mail, vocab, feats


def spam_classifier(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Logistic-regression spam filter over word-presence features; labels held-out and unlabelled mail.

    Vocabulary and model are saved; the returned scores come from the
    reloaded model. The 15 highest-weighted spam terms are saved beside them.
    """
    mail, vocab, feats = _spam_fit(spark, base)
    lr = LogisticRegression(featuresCol="features", labelCol="y", maxIter=50, regParam=0.01,
                            elasticNetParam=0.0)
    model = lr.fit(feats.filter(F.col("split") == "train"))
    out = out or scratch_path(spark, "spam_classifier")
    model.write().overwrite().save(os.path.join(out, "model"))
    spark.createDataFrame([(t,) for t in vocab] or [("<none>",)], "token string").write.mode("overwrite").parquet(
        os.path.join(out, "vocabulary"))
    coef = model.coefficients.toArray()
    top = sorted(range(len(vocab)), key=lambda i: (-coef[i], vocab[i]))[:15]
    spark.createDataFrame([(vocab[i], float(coef[i])) for i in top] or [("", 0.0)],
                          "token string, weight double").write.mode("overwrite").parquet(
        os.path.join(out, "top_spam_terms"))
    reloaded = LogisticRegressionModel.load(os.path.join(out, "model"))
    scored = reloaded.transform(feats)
    score = vector_to_array(F.col("probability"))[1]
    return scored.select("email_id", "label", "split",
                         F.when(F.col("prediction") == 1.0, "spam").otherwise("ham").alias("predicted"),
                         score.alias("score"))


def class_report(pred: DataFrame, classes=LABELS) -> DataFrame:
    """Per-class support, tp/fp/fn, precision, recall and F1, plus macro and weighted averages."""
    aggs = [F.count(F.lit(1)).alias("total")]
    for c in classes:
        aggs += [F.count_if(F.col("label") == c).alias(f"sup_{c}"),
                 F.count_if((F.col("label") == c) & (F.col("predicted") == c)).alias(f"tp_{c}"),
                 F.count_if((F.col("label") != c) & (F.col("predicted") == c)).alias(f"fp_{c}"),
                 F.count_if((F.col("label") == c) & (F.col("predicted") != c)).alias(f"fn_{c}")]
    r = pred.agg(*aggs).first()
    rows, total = [], r["total"]
    for c in classes:
        tp, fp, fn = r[f"tp_{c}"], r[f"fp_{c}"], r[f"fn_{c}"]
        p = tp / (tp + fp) if tp + fp else 0.0
        rc = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * p * rc / (p + rc) if p + rc else 0.0
        rows.append((c, r[f"sup_{c}"], tp, fp, fn, p, rc, f1))
    macro = [sum(x[i] for x in rows) / len(rows) for i in (5, 6, 7)]
    weighted = [sum(x[i] * x[1] for x in rows) / total if total else 0.0 for i in (5, 6, 7)]
    rows.append(("macro", total, None, None, None, *macro))
    rows.append(("weighted", total, None, None, None, *weighted))
    return pred.sparkSession.createDataFrame(
        rows, "class string, support bigint, tp bigint, fp bigint, fn bigint, precision double, recall double, "
              "f1 double")


def spam_model_report(spark: SparkSession, base: str) -> DataFrame:
    return class_report(spam_classifier(spark, base).filter(F.col("split") == "test"))


def spam_model_compare(spark: SparkSession, base: str, seed: int = 5) -> DataFrame:
    """Six classifiers on one split and feature set; ``best`` marks the first with top test accuracy."""
    _, _, feats = _spam_fit(spark, base)
    train = right_sized(feats.filter(F.col("split") == "train"), TEXT_ROWS)
    test = feats.filter(F.col("split") == "test")
    models = [
        ("linear_svc", LinearSVC(featuresCol="features", labelCol="y", maxIter=50, regParam=0.01)),
        ("logistic_regression", LogisticRegression(featuresCol="features", labelCol="y", maxIter=50,
                                                   regParam=0.01)),
        ("naive_bayes", NaiveBayes(featuresCol="features", labelCol="y", modelType="bernoulli")),
        ("decision_tree", DecisionTreeClassifier(featuresCol="features", labelCol="y", maxDepth=10, seed=seed)),
        ("random_forest", RandomForestClassifier(featuresCol="features", labelCol="y", numTrees=40, seed=seed)),
        ("boosted_trees", GBTClassifier(featuresCol="features", labelCol="y", maxIter=20, seed=seed)),
    ]
    rows = []
    for name, est in models:
        m = est.fit(train)
        accs = []
        for part in (train, test):
            r = m.transform(part).agg(F.avg((F.col("prediction") == F.col("y")).cast("double")).alias("a"),
                                      F.count(F.lit(1)).alias("n")).first()
            accs.append((r["a"], r["n"]))
        rows.append([name, accs[0][0], accs[1][0], int(accs[1][1])])
    best = max(range(len(rows)), key=lambda i: (rows[i][2] if rows[i][2] is not None else -1, -i))
    out = [(r[0], r[1], r[2], r[3], i == best) for i, r in enumerate(rows)]
    return spark.createDataFrame(out, "model string, train_accuracy double, test_accuracy double, n_test bigint, "
                                      "best boolean")


def email_word_vectors(spark: SparkSession, base: str, size: int = 50, seed: int = 3, mails_per_part: int = 5_000) -> DataFrame:
    """Word2Vec embeddings trained on every email's tokens, and their mean for every email.

    Words seen once have no vector and don't count in the mean. A mail without known words has zeros.
    Each round trains on parts of about ``mails_per_part`` mails side by side and takes the mean of their vectors.
    """
    path = os.path.join(scratch_path(spark, "email_word_vectors"), "tokens")
    token_arrays(distinct_emails(spark, base), F.col("body")).select("email_id", "tokens").write.parquet(path)
    toks = spark.read.parquet(path)
    w2v = Word2Vec(vectorSize=size, minCount=2, seed=seed, inputCol="tokens", outputCol="vec", maxIter=3,
                   numPartitions=max(1, math.ceil(toks.count() / mails_per_part)))
    known = w2v.fit(toks).getVectors().select(F.col("word").alias("token"), "vector")
    words = toks.select("email_id", F.explode("tokens").alias("token")).groupBy("email_id", "token").agg(
        F.count(F.lit(1)).cast("double").alias("n"))
    means = words.join(known, "token").groupBy("email_id").agg(
        vector_to_array(Summarizer.mean(F.col("vector"), F.col("n"))).alias("vector"))
    return toks.select("email_id", F.size("tokens").alias("n_tokens")).join(means, "email_id", "left").select(
        "email_id", F.coalesce("vector", F.array_repeat(F.lit(0.0), size)).alias("vector"), "n_tokens")
