"""Person matching beyond the exact key: near-miss names and transitive clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions import strip_ws
from caseflow.operators.linking import PERSON_KEY, SOURCE_REGISTRY
from caseflow.session import new_work_dir


def deletion_variants(name: Column) -> Column:
    """The name itself and every string made by deleting one of its characters.

    Two names within edit distance 1 always share a variant (equal, one
    deletion apart, or equal after deleting the substituted position), so
    joining on shared variants finds every such pair without comparing all
    names of a birth date with each other.
    """
    n = F.char_length(name)
    return F.transform(
        F.sequence(F.lit(0), n),
        lambda i: F.when(i == 0, name).otherwise(
            F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, n))
        ),
    )


def _variant_hashes(keys: DataFrame, id_name: str) -> DataFrame:
    """Each key's id with a hash of its birth date and every pair of name variants."""
    first, last = (deletion_variants(strip_ws(F.col(c))) for c in ("first_name", "last_name"))
    return keys.select("id", "dob", F.explode(first).alias("fv"), last.alias("lasts")).select(
        F.col("id").alias(id_name), "dob", "fv", F.explode("lasts").alias("lv")).select(
        id_name, F.xxhash64("dob", "fv", "lv").alias("h"))


def fuzzy_person_match(registry_clean: DataFrame, vendor_clean: DataFrame,
                       key: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Registry and vendor keys with equal birth date whose trimmed names are each within one edit.

    Candidates are found on hashes alone, two numbers a row; the names are
    fetched for the candidates and compared then, which also drops the rare
    pairs that only a hash brought together.
    """

    def distinct_keys(rows: DataFrame) -> DataFrame:
        complete = rows.select(*key).dropna().distinct()
        return complete.withColumn("id", F.xxhash64(*key))

    reg, ven = distinct_keys(registry_clean), distinct_keys(vendor_clean)
    # A key has dozens of variants, which size estimates leave out: without the hint they may be broadcast.
    pairs = _variant_hashes(reg, "reg_id").join(_variant_hashes(ven, "vendor_id").hint("merge"), "h").select(
        "reg_id", "vendor_id").distinct()
    named = pairs.join(reg.toDF("reg_first_name", "reg_last_name", "dob", "reg_id").hint("merge"), "reg_id").join(
        ven.toDF("vendor_first_name", "vendor_last_name", "vendor_dob", "vendor_id").hint("merge"), "vendor_id")
    scored = named.withColumns({
        f"{part}_distance": F.levenshtein(strip_ws(F.col(f"reg_{part}_name")), strip_ws(F.col(f"vendor_{part}_name")))
        for part in ("first", "last")})
    exact = (F.col("reg_first_name") == F.col("vendor_first_name")) & (F.col("reg_last_name") == F.col("vendor_last_name"))
    close = (F.col("first_distance") <= 1) & (F.col("last_distance") <= 1) & (F.col("dob") == F.col("vendor_dob"))
    return scored.where(close & ~exact).select(
        "reg_first_name", "reg_last_name", "vendor_first_name", "vendor_last_name", "dob",
        "first_distance", "last_distance")


# ---- connected components ----------------------------------------------------------

def _neighbourhoods(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    nb = _neighbourhoods(edges)
    mins = nb.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return nb.join(mins, "u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    nb = _neighbourhoods(edges).where(F.col("v") <= F.col("u"))
    nodes = nb.select("u").distinct().select("u", F.col("u").alias("v"))
    nb = nb.unionByName(nodes).distinct()
    mins = nb.groupBy("u").agg(F.min("v").alias("m"))
    return nb.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _fingerprint(edges: DataFrame):
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node as the smallest node id in it (string order).

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), until the edge
    set stops changing; every step is a grouped minimum and a join, and the
    edges are checkpointed each round so the lineage stays short. ``nodes``
    has column ``node``; ``edges`` has ``u`` and ``v``.
    """
    if not spark.sparkContext.getCheckpointDir():
        from caseflow.session import work_root
        work_root(spark)
    current = edges.select("u", "v").where(F.col("u") != F.col("v")).distinct().checkpoint()
    before = _fingerprint(current)
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    labels = _neighbourhoods(current).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return nodes.join(labels, nodes["node"] == labels["u"], "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def person_clusters(spark: SparkSession, combined: DataFrame, registry_clean: DataFrame,
                    key: Sequence[str] = PERSON_KEY) -> DataFrame:
    """Records grouped into people through shared person keys and registry person ids.

    Each group of records sharing a key (or a person id) is linked as a star
    to its smallest member, never as all pairs, before the components run.
    """
    node = F.concat(F.col("source"), F.lit(":"), F.col("record_id"))
    # Several steps read these rows; written once, the records aren't cleaned and combined again for each.
    rows = combined.select(node.alias("node"), "source", "record_id", *key)
    path = new_work_dir(spark, "cluster_records")
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    nodes = rows.select("node", "source", "record_id").distinct()
    keyed = rows.select("node", *key).distinct()
    hubs = keyed.groupBy(*key).agg(F.min("node").alias("hub"))
    cond = None
    for c in key:
        term = keyed[c].eqNullSafe(hubs[c])
        cond = term if cond is None else cond & term
    key_edges = keyed.join(hubs, cond).select(F.col("node").alias("u"), F.col("hub").alias("v"))
    reg_nodes = nodes.where(F.col("source") == SOURCE_REGISTRY)
    pid = registry_clean.select(
        F.concat(F.lit(SOURCE_REGISTRY + ":"), F.col("incident_id").cast("string")).alias("node"), "person_id"
    ).where(F.col("person_id").isNotNull()).distinct().join(reg_nodes.select("node"), "node")
    pid_hubs = pid.groupBy("person_id").agg(F.min("node").alias("hub"))
    pid_edges = pid.join(pid_hubs, "person_id").select(F.col("node").alias("u"), F.col("hub").alias("v"))
    comps = connected_components(spark, nodes.select("node"), key_edges.unionByName(pid_edges))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = nodes.join(comps, "node").join(sizes, "component")
    return out.select("source", "record_id", F.col("component").alias("cluster_id"), "cluster_size")
