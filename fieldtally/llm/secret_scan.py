"""Secret scanning for text, using only built-in Spark functions.

A broad regex extracts candidates, most of which are false positives: checksums, identifiers, placeholders. A random
forest trained on labelled findings then scores each candidate on its length, character transitions, dictionary
word coverage, file path and surrounding keywords. The forest is evaluated as a SQL expression.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    left,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    size,
    split,
    substring_index,
    when,
)

from fieldtally.llm.corpus import DOCUMENT_KEY, select_with_document_key
from fieldtally.llm.steps import bounded_sample, store
from fieldtally.sources.scratch import scratch_folder, scratch_scope

# Matches a private key block, a password in a URL, a value assigned with = or :, or any long token.
_CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9+/_-])(?:"
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
    r"|(?<=:)[^\s:@/]{6,64}+(?=@)"
    r"""|(?=[^\s"']{8})(?<=[=:] ?["']?)(?!//|\w{2,12}://)[^\s"'`,;&<>()]{8,}+"""
    r"|[A-Za-z0-9+/_-]{20,}+(?:\.[A-Za-z0-9_-]{8,}+){0,2}={0,2})"
)

_CONTEXT_CHARS = 40

# Words that are common in identifiers and placeholders, and rare in generated credentials.
DICTIONARY = tuple("""
    access account admin api application auth base buffer build builder cache change check class client code config
    connection content context controller count create data database default delete demo dummy element enter
    environment error event example exception factory fake false field file filter format function get goes handler
    header here host index info input insert instance interface internal item json key length list load local login
    manager message method model module name none null number object option output page parameter password path
    placeholder private process project property provider public query read redacted replace request resource
    response result sample secret server service session set setting source state status store stream string system
    table test text time todo token true type undefined update user util value version view window with write your
    """.split())

# Context keywords that indicate a credential, and those that indicate a false positive.
_CREDENTIAL_WORDS = r"pass(word|wd|phrase)|pwd|secret|token|credential|bearer|authorization|(api|access|private)\W?_?key"
_HARMLESS_WORDS = r"commit|sha\d*\b|md5|checksum|digest|hash|uuid|etag|revision|version|(\b|_)id\b|example|dummy|sample"

# Paths that typically contain dummy credentials, and paths that typically contain real ones.
_EXAMPLE_PATHS = r"(^|[/_.-])(tests?|specs?|fixtures?|mocks?|examples?|samples?|docs?|readme)([/_.-]|$)"
_CONFIGURATION_PATHS = r"\.(env|ini|cfg|conf|properties|ya?ml|toml|tfvars|pem)$|config|settings|credentials|secrets"


@dataclass(frozen=True)
class SecretForest:
    """Decision trees as SQL expressions over the ``features`` array, plus the dictionary used to build the features."""

    trees: tuple[str, ...]
    dictionary: Sequence[str]


def find_candidates(docs: DataFrame, path_col: str | None = None) -> DataFrame:
    """Extract candidate secrets and their surrounding context.

    Returns the document key, ``path``, ``start`` (0-based character offset), ``value`` and the text ``before``
    and ``after`` it.

    ``path_col`` names the optional file path column. Null and empty texts yield no candidates, a null path is
    treated as empty, and rows are deduplicated on id, text and path. Texts are not truncated.
    """
    file_path = coalesce(col(path_col) if path_col else lit(None), lit("")).alias(
        "path"
    )
    matches = regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0).alias("values")
    gap_before, gap_after = (col("gaps")[col("number") + offset] for offset in (0, 1))
    match_window = Window.partitionBy(*DOCUMENT_KEY, "path").orderBy("number")
    return (
        select_with_document_key(docs, file_path, "text", matches)
        .withColumn("gaps", when(size("values") > 0, split("text", _CANDIDATE_PATTERN)))
        .select(
            *DOCUMENT_KEY,
            "path",
            "gaps",
            posexplode_outer("values").alias("number", "value"),
        )
        .withColumn(
            "before", substring_index(right(gap_before, lit(_CONTEXT_CHARS)), "\n", -1)
        )
        .withColumn(
            "after", substring_index(left(gap_after, lit(_CONTEXT_CHARS)), "\n", 1)
        )
        .withColumn("advance", F.length(gap_before) + F.length("value"))
        .filter(col("value").isNotNull())
        .drop("gaps")
        .distinct()
        .withColumn("start", F.sum("advance").over(match_window) - F.length("value"))
        .select(*DOCUMENT_KEY, "path", "start", "value", "before", "after")
    )


def _build_features(dictionary: Sequence[str]) -> Column:
    value, path, before, after = (
        coalesce(name, lit("")) for name in ("value", "path", "before", "after")
    )
    length = greatest(F.length(value), lit(1))

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def matches(text: Column, pattern: str) -> Column:
        return text.rlike(f"(?i){pattern}")

    word_pattern = "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True)))
    composition = [
        length,
        match_rate("[0-9]"),
        match_rate("[A-Z]"),
        match_rate("[^A-Za-z0-9]"),
        matches(value, "^[0-9a-f]+$"),
    ]
    transitions = [
        match_rate("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_rate("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        match_rate(r"(.)(?=\1)"),
        match_rate("(?i)[aeiou](?=[a-z&&[^aeiou]])"),
        size(array_distinct(split(value, ""))) / least(length, lit(64)),
    ]
    coverage = 1 - F.length(regexp_replace(value, f"(?i){word_pattern}", "")) / length
    path_flags = [matches(path, _EXAMPLE_PATHS), matches(path, _CONFIGURATION_PATHS)]
    context_flags = [
        matches(before, rf"({_CREDENTIAL_WORDS})\W*$"),
        matches(before, _CREDENTIAL_WORDS),
        matches(before, _HARMLESS_WORDS),
        matches(after, _HARMLESS_WORDS),
        matches(before, r"""[=:] ?["']?$"""),
        matches(before, r"://[^\s/]*:$") & after.startswith("@"),
    ]
    return array(
        *[
            feature.cast("double")
            for feature in (
                *composition,
                *transitions,
                coverage,
                *path_flags,
                *context_flags,
            )
        ]
    )


def train_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    trees: int = 40,
    max_depth: int = 8,
    sample_findings: int = 200_000,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on at most ``sample_findings`` candidates labelled with ``is_secret``.

    Unlabelled findings are ignored. With no training data, the forest classifies every candidate as a secret.
    """
    spark = findings.sparkSession
    labelled = findings.select("value", "path", "before", "after", "is_secret").dropna(
        subset="is_secret"
    )
    with scratch_scope():
        sample = store(bounded_sample(labelled, sample_findings))
        if sample.isEmpty():
            return SecretForest(("1D",), dictionary)
        training_data = sample.select(
            array_to_vector(_build_features(dictionary)).alias("features"),
            col("is_secret").cast("double").alias("label"),
        )
        model_path = f"{scratch_folder(spark)}/forest"
        RandomForestClassifier(numTrees=trees, maxDepth=max_depth, seed=seed).fit(
            store(training_data)
        ).save(model_path)
        # Safe to collect: each tree has at most 2 ** (max_depth + 1) nodes.
        nodes = {
            (row.treeID, row.nodeData.id): row.nodeData
            for row in spark.read.parquet(f"{model_path}/data").collect()
        }

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{1 - node.impurityStats[0] / sum(node.impurityStats)!r}D"
        condition = f"features[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D"
        return f"IF({condition}, {node_to_sql(tree_id, node.leftChild)}, {node_to_sql(tree_id, node.rightChild)})"

    return SecretForest(
        tuple(node_to_sql(tree_id, 0) for tree_id in range(trees)), dictionary
    )


def score_candidates(candidates: DataFrame, forest: SecretForest) -> DataFrame:
    """Add the ``probability`` of being a secret to each candidate returned by ``find_candidates``."""
    tree_scores = expr(f"array({', '.join(forest.trees)})")
    probability = aggregate(tree_scores, lit(0.0), lambda acc, x: acc + x) / len(
        forest.trees
    )
    # explode() ensures the features are computed once; otherwise filter pushdown would inline them into every node.
    with_features = candidates.withColumn(
        "features", explode(array(_build_features(forest.dictionary)))
    )
    return with_features.withColumn("probability", probability).drop("features")


def find_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the candidates classified as secrets, without exposing their values.

    The columns are ``doc_id``, ``path``, the character offsets ``start`` and ``end`` (exclusive), ``probability``
    and the value's SHA-256 ``fingerprint``. Nulls, empty texts and duplicates are handled as in ``find_candidates``.
    """
    secrets = score_candidates(find_candidates(docs, path_col), forest).filter(
        col("probability") >= min_probability
    )
    end = col("start") + F.length("value")
    return secrets.select(
        "doc_id",
        "path",
        "start",
        end.alias("end"),
        "probability",
        sha2("value", 256).alias("fingerprint"),
    )
