"""One row per person from sign-ups that were typed anew each time.

Sign-ups that share a contact, an address, a birthday or a name are candidates.  A logistic
model learns from people's verdicts which pairs are one person, and accepted pairs are followed
to groups.  Members of a household share nearly everything but the given name, so candidates must
agree in a name or its initial besides what they share.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfeed.functions.contact import email_key, phone_key
from keyfeed.functions.text import likeness, plain_name
from keyfeed.operators.sequence import offset_bucket, with_previous
from keyfeed.plans.identity import connected_components
from keyfeed.session import stage
from keyfeed.sources import landed

PERSON_COLUMNS = ["first_name", "last_name", "gender", "address", "post_code", "email", "username", "dob",
                  "registered_date", "phone", "picture"]


def traits(signups: DataFrame) -> DataFrame:
    """What sign-ups are compared by: names, contacts, address and birthday in one notation each."""
    address = F.concat_ws(" ", "post_code", F.regexp_extract("address", r"^\s*(\S+)", 1))
    return signups.select(
        "signup_no", plain_name("first_name").alias("first"), plain_name("last_name").alias("last"),
        email_key("email").alias("email"), phone_key("phone").alias("phone"), F.lower("username").alias("username"),
        F.when(F.col("post_code").isNotNull() & F.col("address").isNotNull(), address).alias("place"),
        F.left("dob", F.lit(10)).alias("birthday"), "gender")


def candidates(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of sign-ups to be judged: neighbours, by number, among those with a common key.

    Neighbours are enough, as accepted pairs are followed from one to the next, and a key shared by
    very many sign-ups gives no more pairs than it has members.
    """
    shared = {"e": "email", "p": "phone", "a": "place", "b": "birthday"}
    keys = [F.concat_ws("|", F.lit(k), c, F.lit(part), name) for k, c in shared.items()
            for part, name in (("i", F.left("first", F.lit(1))), ("i", F.left("last", F.lit(1))), ("n", F.col("first")))]
    needs = [F.col(c).isNotNull() & F.col(n).isNotNull() for c in shared.values() for n in ("first", "last", "first")]
    names = F.concat_ws("|", F.lit("n"), F.array_sort(F.array("first", "last")))
    listed = F.array(*[F.when(n, k) for k, n in zip(keys, needs)],
                     F.when(F.col("first").isNotNull() & F.col("last").isNotNull(), names),
                     F.concat(F.lit("u|"), F.col("username")))
    keyed = rows.select("signup_no", F.explode(F.array_distinct(F.array_compact(listed))).alias("key"))
    linked = with_previous(keyed, "key", ["signup_no"], offset_bucket("signup_no", 1 << 16), ["signup_no"])
    return linked.where("has_prev").select(F.col("prev_signup_no").alias("a"), F.col("signup_no").alias("b")).distinct()


def compare(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """``pairs`` with ``features``: how alike their names are, and where the rest agrees or differs."""
    a, b = (rows.select(F.col("signup_no").alias(k), F.struct("*").alias(f"_{k}")) for k in "ab")
    joined = pairs.join(a, "a").join(b, "b")

    def like(x: str, y: str) -> Column:
        return F.coalesce(likeness(f"_a.{x}", f"_b.{y}"), F.lit(0.5))

    def agree(trait: str) -> Column:
        """1 where both have the same, -1 where they differ, 0 where one has none."""
        return F.coalesce(F.when(F.col(f"_a.{trait}") == F.col(f"_b.{trait}"), 1.0).when(F.col(f"_a.{trait}") != F.col(f"_b.{trait}"), -1.0), F.lit(0.0))

    straight, swapped = like("first", "first") + like("last", "last"), like("first", "last") + like("last", "first")
    turned = swapped > straight
    measures = {
        "first_like": F.when(turned, like("first", "last")).otherwise(like("first", "first")),
        "last_like": F.when(turned, like("last", "first")).otherwise(like("last", "last")),
        **{f"{t}_agree": agree(t) for t in ("email", "phone", "username", "place", "birthday", "gender")}}
    measured = joined.select(*pairs.columns, *[c.alias(n) for n, c in measures.items()])
    agreeing = sum((F.col(f"{t}_agree") > 0).cast("int") for t in ("email", "phone", "username", "place", "birthday"))
    first, last = F.pow("first_like", F.lit(3)), F.pow("last_like", F.lit(3))  # small typos count little
    # What two sign-ups share says more, the more alike their names are.
    together = [first, last, first * last, agreeing * first, agreeing * first * last, F.least(agreeing, F.lit(2)) * first]
    return measured.select(*pairs.columns, F.array(*[F.col(n).cast("double") for n in measures], *[c.cast("double") for c in together]).alias("features"))


def learn(verdicts: DataFrame, rows: DataFrame) -> LogisticRegressionModel | None:
    """A model of which pairs are one person; None unless the verdicts show both kinds."""
    judged = verdicts.where("same_person is not null").select(F.col("left_no").alias("a"), F.col("right_no").alias("b"),
                                                              F.col("same_person").cast("double").alias("label"))
    examples = stage(compare(judged, rows), "verdicts")
    if examples.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(regParam=0.003).fit(examples.withColumn("features", array_to_vector("features")))


def probability(model: LogisticRegressionModel) -> Column:
    """The model's answer as an expression over ``features``."""
    odds = sum((F.col("features")[i] * float(w) for i, w in enumerate(model.coefficients)), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-odds))


def group_persons(signups: DataFrame, verdicts: DataFrame, least: float = 0.5) -> DataFrame:
    """(id, label): each sign-up and the smallest number among the same person's.

    Pairs that the model gives a probability of at least ``least`` are linked.  Without usable
    verdicts every sign-up is a person.
    """
    rows = stage(traits(signups), "traits")
    model = learn(verdicts, rows)
    if model is None:
        return rows.select(F.col("signup_no").alias("id"), F.col("signup_no").alias("label"))
    links = compare(candidates(rows), rows).where(probability(model) >= least).select("a", "b")
    edges = stage(links.select(F.explode(F.array("a", "b")).alias("id"), F.struct("a", "b").alias("key")), "links")
    return connected_components(rows.select(F.col("signup_no").alias("id")), edges)


def merge_persons(signups: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per group: its sign-ups, and in each column the latest value that is not null."""
    order = F.struct("fetched_at", "signup_no")
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in PERSON_COLUMNS]
    return (signups.join(groups, F.col("signup_no") == F.col("id")).groupBy(F.col("label").alias("person_no"))
            .agg(F.array_sort(F.collect_list("signup_no")).alias("signup_nos"), *latest))


def build_person_table(spark: SparkSession, folder: str) -> DataFrame:
    """The person table of all sign-ups; every fifth verdict is left for judging the result."""
    signups = landed.read_table(spark, folder, "signups")
    verdicts = landed.read_table(spark, folder, "reviewed_pairs").where("pair_no % 5 <> 0")
    return stage(merge_persons(signups, group_persons(signups, verdicts)), "persons")
