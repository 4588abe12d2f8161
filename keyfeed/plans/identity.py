"""Identity jobs: ids that likely belong to one person.

The ingest gives every fetch a new id, so one person fetched twice is stored under
two ids.  These jobs find such ids by shared contact keys (linked transitively),
by folded name and address, and with a learned pair scorer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfeed.functions import contact
from keyfeed.functions import text as txt
from keyfeed.plans.load import current_users
from keyfeed.session import stage


def contact_edges(users: DataFrame) -> DataFrame:
    """(id, key) pairs: the e-mail key and the phone key of each user, where present."""
    e = users.select("id", F.concat(F.lit("e:"), contact.email_key("email")).alias("key"))
    p = users.select("id", F.concat(F.lit("p:"), contact.phone_key("phone")).alias("key"))
    return e.unionByName(p).filter(F.col("key").isNotNull()).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component (nodes linked via shared keys).

    Each round, every key takes the smallest label among its nodes and every node the
    smallest label among its keys; both steps are aggregations that combine
    partially, so a key shared by very many nodes does not land whole on one task.
    Then every node also takes its label's label (pointer jumping), which halves the
    remaining distance along a chain, so the number of rounds grows with the
    logarithm of a component's diameter.  Labels are written to the shared folder each
    round, which cuts the lineage.  Labels only decrease, so the rounds end by themselves.
    """
    labels = stage(nodes.select("id", F.col("id").alias("label")), "components")
    while True:
        key_min = edges.join(labels, "id").groupBy("key").agg(F.min("label").alias("kl"))
        node_min = edges.join(key_min, "key").groupBy("id").agg(F.min("kl").alias("nl"))
        hop = labels.join(node_min, "id", "left").select(
            "id", F.least("label", F.coalesce("nl", "label")).alias("label"),
            F.col("label").alias("_old"))
        hop = stage(hop, "components")
        parent = hop.select(F.col("id").alias("label"), F.col("label").alias("_grand"))
        jumped = hop.join(parent, "label", "left").select(
            "id", F.least("label", F.coalesce("_grand", "label")).alias("label"), "_old")
        new = stage(jumped, "components")
        if new.filter(F.col("label") != F.col("_old")).limit(1).count() == 0:
            return new.select("id", "label")
        labels = new.select("id", "label")


def link_user_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Per current id: its group (smallest id linked to it by e-mail or phone) and group size."""
    users = stage(current_users(spark, folder).select("id", "email", "phone"), "identity_users")
    comp = connected_components(users.select("id"), contact_edges(users))
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "label").select("id", F.col("label").alias("group_id"), "group_size")


# Names count as nearly the same when their edit distance is at most this share of
# the longer name (after folding case and white space).
NAME_DISTANCE_SHARE = 0.2


def allowed_edits(length):
    return F.floor(length * F.lit(NAME_DISTANCE_SHARE)).cast("int")


def near_names(names: DataFrame) -> DataFrame:
    """Pairs (r, m) of the profiles ``who`` in one ``block`` whose different ``name_text`` are nearly the same.

    If two names are within d edits and the longer is cut into d + 1 pieces, one piece
    stands unchanged in the shorter, shifted by no more than the edits before and after it
    allow.  Only names that share such a piece are compared, and none that match are missed.
    """
    several = names.groupBy("block").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("block")
    names = stage(names.join(several, "block", "left_semi").withColumn("_length", F.length("name_text")), "near_names")

    def cut(sized: DataFrame) -> DataFrame:
        """One row per piece of a name of ``size`` characters: where it begins and how long it is."""
        edits = allowed_edits(F.col("size"))
        parts = sized.withColumn("_edits", edits).filter(F.col("_edits") > 0) \
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("_edits"))))
        begin = F.floor(F.col("part") * F.col("size") / (F.col("_edits") + 1)).cast("int")
        end = F.floor((F.col("part") + 1) * F.col("size") / (F.col("_edits") + 1)).cast("int")
        return parts.withColumn("_begin", begin).withColumn("_width", end - begin)

    def piece(begin: str):
        return F.col("name_text").substr(F.col(begin) + 1, F.col("_width")).alias("piece")

    keys = ["block", "size", "part", "piece"]
    longer = cut(names.withColumn("size", F.col("_length"))).select(
        *keys[:3], piece("_begin"), F.col("name_text").alias("_longer"), F.col("who").alias("r"))
    sizes = F.sequence(F.col("_length"), F.floor(F.col("_length") / (1 - NAME_DISTANCE_SHARE)).cast("int") + 1)
    moved = F.col("_begin") + F.col("_length") - F.col("size")
    after = F.col("_edits") - F.col("part")
    shorter = cut(names.withColumn("size", F.explode(sizes))) \
        .withColumn("_from", F.greatest(F.lit(0), F.col("_begin") - F.col("part"), moved - after)) \
        .withColumn("_to", F.least(F.col("_length") - F.col("_width"), F.col("_begin") + F.col("part"), moved + after)) \
        .filter(F.col("_from") <= F.col("_to")) \
        .withColumn("_at", F.explode(F.sequence("_from", "_to"))) \
        .select(*keys[:3], piece("_at"), F.col("name_text").alias("_shorter"), F.col("who").alias("m"))
    return longer.join(shorter, keys).filter(
        (F.col("_longer") != F.col("_shorter"))
        & (F.levenshtein("_longer", "_shorter") <= allowed_edits(F.col("size")))).select("r", "m")


def near_duplicate_users(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of current users with nearly the same name and address but different ids,
    e-mails and phones.

    Names and address parts are compared without case, accents or extra white space
    (an ICU collation).  Addresses are nearly the same when they are equal or share two
    of street line, locality (city, state, country) and post code; users are blocked by
    each of these.  In a block, users of one name are each paired with one of them, so
    that n users give n - 1 pairs rather than all, and different names within a small
    edit distance are all paired, by one user each.  Users who share an e-mail or phone
    are not paired; link_user_identities finds them.
    """
    from keyfeed.functions import address as addr

    users = current_users(spark, folder)
    parts = addr.split_address("address")
    street = F.concat_ws(" ", parts["street_number"], parts["street"])
    locality = F.concat_ws(", ", parts["city"], parts["state"], parts["country"])
    full_name = F.concat_ws(" ", "first_name", "last_name")
    keep = ["id", "first_name", "last_name", "address", "email", "phone"]
    base = users.select(
        F.struct(*keep).alias("who"), txt.match_key(full_name).alias("name_key"),
        F.lower(F.regexp_replace(F.trim(full_name), r"(?U)\s+", " ")).alias("name_text"),
        txt.match_key("address").alias("address_key"),
        txt.match_key(street).alias("street_key"), txt.match_key(locality).alias("locality_key"),
        txt.match_key("post_code").alias("post_key")).filter(F.length("name_key") > 0)
    rows = None
    for kind, block in enumerate([["address_key"], ["street_key", "locality_key"], ["street_key", "post_key"],
                                  ["locality_key", "post_key"]]):
        filled = base
        for key in block:
            filled = filled.filter(F.length(key) > 0)
        key = txt.match_key(F.concat_ws("|", F.lit(str(kind)), *[F.col(c).cast("string") for c in block]))
        part = filled.select(key.alias("block"), "name_key", "name_text", "who")
        rows = part if rows is None else rows.unionByName(part)
    rows = stage(rows, "near_duplicates")
    # Users with both contacts stand for the others, as a missing one never counts as different from another.
    first = F.min_by("who", F.struct(F.col("who.email").isNull() | F.col("who.phone").isNull(), F.col("who.id")))
    same = rows.join(rows.groupBy("block", "name_key").agg(first.alias("r"), F.count(F.lit(1)).alias("_n"))
                     .filter(F.col("_n") > 1), ["block", "name_key"]).select("r", F.col("who").alias("m"))
    near = near_names(rows.groupBy("block", "name_text").agg(first.alias("who")))
    differs = (~F.col("m.email").eqNullSafe(F.col("r.email"))
               & ~F.col("m.phone").eqNullSafe(F.col("r.phone")))
    pairs = same.unionByName(near).filter((F.col("r.id") != F.col("m.id")) & differs).select(
        F.when(F.col("r.id") < F.col("m.id"), F.col("r")).otherwise(F.col("m")).alias("a"),
        F.when(F.col("r.id") < F.col("m.id"), F.col("m")).otherwise(F.col("r")).alias("b"))
    return pairs.select(*[F.col(f"{side}.{c}").alias(f"{c}_{side}") for c in ("id", "first_name", "last_name", "address")
                          for side in ("a", "b")]).dropDuplicates(["id_a", "id_b"])


PAIR_FIELDS = ["first_name", "last_name", "gender", "address", "post_code", "email", "username",
               "registered_date", "phone", "picture"]


def pair_features(pairs: DataFrame) -> DataFrame:
    """Similarity features of two profiles (columns ``a_<f>`` and ``b_<f>``)."""
    feats = []
    for f in PAIR_FIELDS:
        a, b = F.col(f"a_{f}"), F.col(f"b_{f}")
        feats.append(F.when(a.isNull() | b.isNull(), 0.5).when(a == b, 1.0).otherwise(0.0)
                     .alias(f"eq_{f}"))
    for f in ["first_name", "last_name", "address", "email"]:
        a, b = F.coalesce(F.col(f"a_{f}"), F.lit("")), F.coalesce(F.col(f"b_{f}"), F.lit(""))
        longest = F.greatest(F.length(a), F.length(b), F.lit(1))
        feats.append((F.lit(1.0) - F.levenshtein(a, b) / longest).alias(f"sim_{f}"))
    pa = contact.phone_key("a_phone")
    pb = contact.phone_key("b_phone")
    feats.append(F.when(pa.isNull() | pb.isNull(), 0.5).when(pa == pb, 1.0).otherwise(0.0).alias("eq_phone_digits"))
    return pairs.select("*", *feats)


def profile_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled pairs of profiles drawn from the topic's history.

    Positive: consecutive distinct states of one id (one person whose row changed).
    Negative: each id's latest state against the latest state of the next id in hash
    order within a hash bucket (two different people).  Each message contributes at
    most one pair, so the pair count grows linearly with the topic.
    """
    from keyfeed.plans.history import _with_previous

    prev = _with_previous(spark, folder)
    same = F.lit(True)
    for c in PAIR_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    pos = prev.filter(F.col("has_prev") & ~same).select(
        F.col("id").alias("id_a"), F.col("id").alias("id_b"),
        *[F.col(f"prev_{c}").alias(f"a_{c}") for c in PAIR_FIELDS],
        *[F.col(c).alias(f"b_{c}") for c in PAIR_FIELDS], F.lit(1.0).alias("label"))
    users = current_users(spark, folder).withColumn("_h", F.xxhash64("id")) \
        .withColumn("_bucket", F.pmod(F.col("_h"), F.lit(1024)))
    w = Window.partitionBy("_bucket").orderBy("_h", "id")
    nxt = users.select("*", *[F.lead(c).over(w).alias(f"n_{c}") for c in ["id"] + PAIR_FIELDS])
    neg = nxt.filter(F.col("n_id").isNotNull()).select(
        F.col("id").alias("id_a"), F.col("n_id").alias("id_b"),
        *[F.col(c).alias(f"a_{c}") for c in PAIR_FIELDS],
        *[F.col(f"n_{c}").alias(f"b_{c}") for c in PAIR_FIELDS], F.lit(0.0).alias("label"))
    return pos.unionByName(neg)


def person_match_model(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Train a logistic-regression pair scorer and score held-out pairs.

    Pairs are split by a hash of the first id, so no id is in both the training and
    the held-out part.  Returns the held-out pairs with label and score (the
    probability that both profiles describe one person).
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    pairs = stage(pair_features(profile_pairs(spark, folder)), "match_pairs")
    feats = [c for c in pairs.columns if c.startswith(("eq_", "sim_"))]
    held = F.pmod(F.xxhash64("id_a", F.lit(seed)), F.lit(5)) == 0
    train = VectorAssembler(inputCols=feats, outputCol="features").transform(pairs.filter(~held))
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                               regParam=0.01).fit(train)
    # Score with the fitted weights as a column expression: one multiply-add per
    # feature inside the JVM, with nothing but the weights shipped to the tasks.
    weights = model.coefficients.toArray().tolist()
    margin = F.lit(float(model.intercept))
    for name, w in zip(feats, weights):
        margin = margin + F.col(name) * F.lit(float(w))
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return pairs.filter(held).select("id_a", "id_b", F.col("label").cast("int").alias("label"),
                                     score.alias("score"))
