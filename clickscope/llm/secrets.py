"""Secret scans with a ledger: each distinct content is scanned once for each version of a rule.

A version of a file is a row (path, content). Contents are addressed by their digest, so a content that
comes back in another version or under another path is known. The ledger remembers which digests
were scanned by which rule version, and what was found. A run scans only what the ledger lacks, appends
it, and joins the findings to every path that holds the content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.common import cut_lineage, read_table
from clickscope.session import run_folder

#: kind: (version, pattern, group whose length counts, least length). Matches are leftmost and do not
#: overlap within a kind; too short ones are dropped afterwards. The order settles equal starts.
RULES = {
    "assign": (1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (1, r"[0-9a-f]{24,}", 0, 24),
    "private_key": (1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    "forge_token": (1, r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
}
SPAN = "struct<start:int,place:int,end:int,kind:string,version:int>"
LEDGER = f"struct<blob:string,rules:array<string>,spans:array<{SPAN}>>"
#: Kinds whose spans the summary columns count.
BASE_KINDS = ("assign", "access", "hex")


def rule_matches(text: Column, place: int) -> Column:
    """The matches of the rule at ``place``, numbered, each with the gap before it and its length in code points.

    Splitting by the pattern gives the gaps between matches and extraction the matches themselves.
    """
    _, pattern, group, least = list(RULES.values())[place]
    regex = F.lit(pattern)
    columns = {"gap": F.transform(F.split(text, pattern, -1), F.length),
               "length": F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length),
               "size": F.transform(F.regexp_extract_all(text, regex, F.lit(group)), F.length)}
    found = F.transform(F.arrays_zip(*[c.alias(n) for n, c in columns.items()]), lambda m, nth: F.struct(
        F.lit(place).alias("place"), nth.alias("nth"), m["gap"].alias("gap"), m["length"].alias("length"),
        (m["size"] >= least).alias("counts")))
    return F.when(F.regexp_like(text, regex), found)


def rule_id(kind: str) -> str:
    return f"{kind}:{RULES[kind][0]}"


def scan(blobs: DataFrame) -> DataFrame:
    """Ledger rows for ``blob``, ``content`` and ``rules``, the ids of the rules to run on each. No blob may repeat.

    Each match is a row, and its position the sum of the gaps and lengths before it, so that the work grows with
    the number of matches in a text, not with its square.
    """
    nothing = F.array().cast("array<struct<place:int,nth:int,gap:int,length:int,counts:boolean>>")
    found = [F.coalesce(F.when(F.array_contains("rules", rule_id(kind)), rule_matches(F.col("content"), place)), nothing)
             for place, kind in enumerate(RULES)]
    matches = blobs.select("blob", "rules", F.explode_outer(F.concat(*found)).alias("m")).select("blob", "rules", "m.*")
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("blob", "place").orderBy("nth")).cast("int")
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(rule[0]).alias("version")) for kind, rule in RULES.items()])
    own = kinds[F.col("place")]
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "place", "end", own["kind"].alias("kind"), own["version"].alias("version"))
    return matches.withColumn("end", end).groupBy("blob").agg(
        F.first("rules").alias("rules"), F.collect_list(F.when(F.col("counts"), span)).cast(f"array<{SPAN}>").alias("spans"))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger in ``ledger``; a folder that has none yet gets an empty one."""
    schema = spark.range(0).select(F.lit(None).cast(LEDGER).alias("x")).select("x.*")
    schema.write.mode("append").parquet(ledger)
    return spark.read.schema(schema.schema).parquet(ledger)


def update_ledger(versions: DataFrame, ledger: str) -> DataFrame:
    """Scan the pairs of blob and rule version that ``ledger`` lacks, append them, return the ledger.

    ``versions`` has ``blob`` (digest) and ``content``; equal contents are scanned once. A run that was
    stopped before its write leaves the ledger as it was, so the next run does that work.
    """
    known = read_ledger(versions.sparkSession, ledger)
    every_rule = F.array(*[F.lit(rule_id(kind)) for kind in RULES])
    blobs = versions.groupBy("blob").agg(F.first("content").alias("content"))
    if known.isEmpty():
        pending = blobs.withColumn("rules", every_rule)
    else:
        done = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
        nothing = F.array().cast("array<string>")
        pending = (blobs.join(done, "blob", "left")
                   .withColumn("rules", F.array_except(every_rule, F.coalesce("done", nothing)))
                   .where(F.size("rules") > 0))
    scan(pending).write.mode("append").parquet(ledger)
    return read_ledger(versions.sparkSession, ledger)


def findings(ledger: DataFrame) -> DataFrame:
    """blob and its spans under the current rule versions, by start and then by kind; blobs without any are left out."""
    current = F.array(*[F.lit(rule_id(kind)) for kind in RULES])
    now = F.filter("spans", lambda s: F.array_contains(current, F.concat_ws(":", s["kind"], s["version"])))
    return (ledger.select("blob", now.alias("spans")).where(F.size("spans") > 0)
            .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans")))


def with_secrets(paths: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``spans`` to every row of ``paths`` (which has ``blob``): empty where nothing was found."""
    return (paths.join(findings(ledger), "blob", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(f"array<{SPAN}>"))))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, all spans, and a digest of the spans of the base kinds.

    Null texts count as empty. The ledger of the run starts empty, so every distinct text is scanned.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("content")).withColumn("blob", F.sha2("content", 256))
    ledger = update_ledger(docs.select("blob", "content"), run_folder(spark, "secret-ledger"))
    found = with_secrets(cut_lineage(docs.select("doc_id", "blob")), ledger)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
