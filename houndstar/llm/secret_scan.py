"""Secrets in texts: wide patterns propose strings, a random forest removes false findings."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houndstar.session import freeze

#: Sixteen or more characters of keys and digests in a row, with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}"
#: Key formats that providers publish.
PROVIDER = (r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abpr]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}"
            r"|AIza[A-Za-z0-9_-]{35})(?![A-Za-z0-9])")
#: Text before a value that something is assigned to a name for secrets.
ASSIGNED = r"(?i)(key|token|secret|passw(or)?d|pwd|auth|credentials?)[\"']?\s*(=|:|:=|=>)\s*[\"']?$"

_NAME = r"(?i:key|token|secret|passwd|password|pwd|auth|credentials?)[\"']?\s{0,20}(?:=>|:=|=|:)\s{0,20}"
#: Any value assigned to a name for secrets: up to the closing quote, or without quotes up to white space. The first two
#: conditions only spare most places the search for a name.
ASSIGNED_VALUE = (r"(?<=[=:>\s\"'])(?<=[=:>]\s{0,20}[\"']?)"
                  rf"(?:(?<={_NAME}\")[^\"\n]+(?=\")|(?<={_NAME}')[^'\n]+(?=')|(?<={_NAME}[\"']?)[^\s\"'=:>](?:\S*[^\s\"',;.)\]}}])?)")
_PROPOSED = f"{PROVIDER}|{ASSIGNED_VALUE}|{CANDIDATE}"
#: Unquoted values that stand for something else: constants, types, variables and calls.
REFERENCE = r"(?i)^(none|null|nil|true|false|undefined|str|string|bytes|int)$|^[$<{%]|[\w.]\("

TRAINING_FINDINGS = 20_000
DICTIONARY_WORDS = 300
FEATURES = ("length", "digits", "capitals", "transitions", "symbols", "covered", "in_path", "assigned", "quoted", "named_nearby", "hex_only",
            "reference", "in_sentence")


def find_candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every string that might be a secret, with its place and the text around it.

    Returns ``doc_id``, ``start`` (code points), ``value``, ``before`` and
    ``after`` (up to 60 characters each). Texts that are null or hold no
    candidate give no row.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    found = texts.select("doc_id", F.regexp_extract_all("text", F.lit(_PROPOSED), F.lit(0)).alias("values"),
                         F.split("text", _PROPOSED, -1).alias("gaps")).filter(F.size("values") > 0)
    lengths = lambda c: F.transform(c, lambda x: F.length(x).cast("long"))
    found = found.withColumn("steps", F.zip_with(lengths("gaps"), lengths("values"), lambda g, v: F.struct(g.alias("g"), v.alias("v"))))
    # Where each value starts: the running length of the gaps and values before it.
    starts = F.aggregate("steps", F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("starts")),
                         lambda acc, s: F.struct((acc["at"] + s["g"] + F.coalesce(s["v"], F.lit(0))).alias("at"),
                                                 F.concat(acc["starts"], F.array(acc["at"] + s["g"])).alias("starts")))["starts"]
    return (found.select("doc_id", "values", "gaps", starts.alias("starts"))
            .select("doc_id", "gaps", "starts", F.posexplode("values").alias("k", "value"))
            .select("doc_id", F.get("starts", F.col("k")).alias("start"), "value",
                    F.right(F.get("gaps", F.col("k")), F.lit(60)).alias("before"), F.left(F.get("gaps", F.col("k") + 1), F.lit(60)).alias("after")))


def _share(pattern: str) -> Column:
    return F.regexp_count("value", F.lit(pattern)) / F.length("value")


def _in_sentence() -> Column:
    """Whether a colon and an ordinary word go on as a sentence, as in "the key: patience and time"."""
    return F.col("before").rlike(r":\s*$") & F.col("value").rlike("^[A-Za-z]+$") & F.col("after").rlike(r"^,?\s+[a-z]+\b")


def add_features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Length, character classes and transitions, dictionary coverage, path and neighbouring words."""
    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    flag = lambda c: c.cast("double")
    values = {
        "length": F.length("value").cast("double"),
        "digits": _share("[0-9]"),
        "capitals": _share("[A-Z]"),
        "transitions": _share("(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[a-z0-9]|(?<=[0-9])[A-Za-z]"),
        "symbols": _share("[+/_=-]"),
        "covered": 1 - F.length(F.regexp_replace(F.lower("value"), known, "")) / F.length("value"),
        "in_path": flag(F.col("before").rlike(r"[./\\:]$") | F.col("value").contains("/") | F.col("after").rlike(r"^[./\\][A-Za-z]")),
        "assigned": flag(F.col("before").rlike(r"[=:]\s*[\"']?$")),
        "quoted": flag(F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']")),
        "named_nearby": flag(F.concat("before", "after").rlike(r"(?i)key|token|secret|passw|pwd|auth|credential")),
        "hex_only": flag(F.col("value").rlike("^([0-9a-f]+|[0-9A-F]+)$")),
        "reference": flag(~F.col("before").rlike("[\"']$") & F.col("value").rlike(REFERENCE)),
        "in_sentence": flag(_in_sentence()),
    }
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(candidates.withColumns(values))


def label_by_format(candidates: DataFrame) -> DataFrame:
    """Label the findings whose form settles them: 1 for secrets, 0 for false findings; leave out the rest.

    Provider formats and values assigned to a name for secrets are secrets.
    Other numbers, repeated characters, placeholders, references and words of a
    sentence are not. An unquoted number after such a name can be either.
    """
    value, assigned, quoted = F.col("value"), F.col("before").rlike(ASSIGNED), F.col("before").rlike("[\"']$")
    number = value.rlike(r"^[0-9_+/=-]+$")
    false = ((number & ~assigned) | value.rlike(r"(.)\1{7}") | value.rlike("(?i)example|placeholder|changeme|xxxx")
             | (~quoted & value.rlike(REFERENCE)) | _in_sentence())
    true = value.rlike(PROVIDER) | (assigned & (quoted | ~number))
    return candidates.withColumn("label", F.when(false, 0.0).when(true, 1.0)).filter("label IS NOT NULL")


def common_words(findings: DataFrame, limit: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of four letters or more around findings."""
    words = findings.select(F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"\b[a-z]{4,}\b"), F.lit(0))).alias("w"))
    top = words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(limit)
    return [r.w for r in top.collect()]


def train_forest(findings: DataFrame, dictionary: list[str]) -> RandomForestClassificationModel | None:
    """A forest that tells secrets from false findings, from rows with ``label``; None without both labels."""
    if findings.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=24, maxDepth=6, minInstancesPerNode=3, seed=7)
    return forest.fit(add_features(findings, dictionary).select("features", "label"))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text",
                 threshold: float = 0.5) -> DataFrame:
    """Secrets in every text after removal of false findings.

    ``labelled`` holds judged findings (``value``, ``before``, ``after``,
    ``label``). Without it, findings of the texts themselves whose form settles
    them serve; at most ``TRAINING_FINDINGS`` of them, in order of a hash, train
    the forest. All texts are scanned, and published key formats are kept
    whatever their score. Returns one row per secret: ``doc_id``,
    ``start``, ``length``, ``value``, ``known_format`` and ``score``. Without
    examples of both kinds nothing is removed and ``score`` is null.
    """
    candidates = freeze(find_candidates(docs, id_column, text_column))
    if labelled is None:
        labelled = label_by_format(candidates).orderBy(F.xxhash64("value", "before"), "value", "before", "after").limit(TRAINING_FINDINGS)
        labelled = freeze(labelled.select("value", "before", "after", "label"))
    dictionary = common_words(labelled)
    forest = train_forest(labelled, dictionary)
    if forest is None:
        scored = candidates.withColumn("score", F.lit(None).cast("double"))
    else:
        scored = forest.transform(add_features(candidates, dictionary)).withColumn("score", vector_to_array("probability")[1])
        scored = scored.filter((F.col("score") >= threshold) | F.col("value").rlike(PROVIDER))
    return scored.select("doc_id", "start", F.length("value").alias("length"), "value",
                         F.col("value").rlike(PROVIDER).alias("known_format"), "score")
