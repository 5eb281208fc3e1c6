"""Find leaked credentials in texts and drop the false findings with a random forest.

Any long run of key-like characters is a candidate; most are ordinary words,
paths or identifiers. The forest judges them by how they look (length, changes
between kinds of characters, share covered by dictionary words), where they
are (path) and which words stand next to them. It learns from findings that
people have labelled.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATE = r"[A-Za-z0-9+/_=\-]{16,}"
TRAINING_ROWS = 20_000
# Common English words and word parts; text made of them is hardly a key.
DICTIONARY = ["able", "and", "are", "ation", "ent", "ers", "for", "from", "had", "has", "her", "his", "ing", "ion", "ment", "ness", "not", "one", "our", "out", "that", "the", "this", "tion", "was", "with", "you"]
SECRET_WORDS = r"(?i)token|secret|passw|pwd|api.?key|auth|credential|bearer|private"
HARMLESS_WORDS = r"(?i)example|sample|dummy|placeholder|checksum|sha\d*|md5|commit|uuid"
TEST_PATH = r"(?i)(?:^|[/_.-])(?:test|tests|example|examples|fixture|fixtures|docs?)(?:[/_.-]|$)"
CONFIG_PATH = r"(?i)\.(?:env|ini|ya?ml|json|toml|cfg|conf|properties)$"
FEATURES = ["length", "digit_share", "upper_share", "kind_changes", "variety", "dictionary_share", "assigned", "secret_near", "harmless_near", "test_path", "config_path"]


def find_candidates(files: DataFrame, keep: tuple[str, ...], path: str = "path", text: str = "text") -> DataFrame:
    """Candidates in whole texts: the columns `keep`, then path, place, part, value, before and after.

    place is the number of the blank-separated word and part the candidate's
    number within it, both from 0. before and after hold what surrounds the
    candidate: the rest of its word up to the next candidate or, where there is
    none on that side, also the three words beyond. A null text has none.
    """
    words = files.where(F.col(text).rlike(CANDIDATE)).select(*keep, F.col(path).alias("path"), F.split(text, r"\s+").alias("words"))
    places = F.filter(F.transform("words", lambda w, i: F.when((F.length(w) >= 16) & w.rlike(CANDIDATE), i)), lambda i: i.isNotNull())
    one = words.select(*keep, "path", "words", F.explode(places).alias("place"))
    around = lambda start, end: F.array_join(F.slice("words", F.greatest(start, F.lit(1)), F.greatest(end - F.greatest(start, F.lit(1)), F.lit(0))), " ")
    at = F.col("place") + 1
    word = F.get("words", F.col("place"))
    joined = lambda *parts: F.concat_ws(" ", *(F.nullif(p, F.lit("")) for p in parts))

    def surrounded(pieces: Column) -> Column:
        """`pieces` are the parts of the word between its candidates, one more than there are candidates."""
        last = F.size(pieces) - 2
        return F.transform(F.regexp_extract_all(word, F.lit(CANDIDATE), F.lit(0)), lambda value, i: F.struct(
            i.alias("part"), value.alias("value"),
            F.when(i == 0, joined(around(at - 3, at), F.get(pieces, i))).otherwise(F.get(pieces, i)).alias("before"),
            F.when(i == last, joined(F.get(pieces, i + 1), around(at + 1, at + 4))).otherwise(F.get(pieces, i + 1)).alias("after"),
        ))

    # The split word is bound to a lambda's variable, so that it is computed once per word.
    found = F.flatten(F.transform(F.array(F.split(word, CANDIDATE)), surrounded))
    return one.select(*keep, "path", "place", F.explode(found).alias("found")).select(*keep, "path", "place", "found.*")


def with_features(candidates: DataFrame) -> DataFrame:
    """Add the forest's input columns."""
    value = F.col("value")
    length = F.length(value).cast("double")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    near = F.concat_ws(" ", "before", "after")
    changes = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    covered = F.length(F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""))
    return candidates.withColumns({
        "length": F.least(length, F.lit(1000.0)), "digit_share": share("[0-9]"), "upper_share": share("[A-Z]"), "kind_changes": share(changes),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / length, "dictionary_share": 1 - covered / length,
        "assigned": flag(F.col("before").rlike(r"[=:]\s*[\"']?$")), "secret_near": flag(near.rlike(SECRET_WORDS)), "harmless_near": flag(near.rlike(HARMLESS_WORDS)),
        "test_path": flag(F.col("path").rlike(TEST_PATH)), "config_path": flag(F.col("path").rlike(CONFIG_PATH)),
    })


def train_filter(labelled: DataFrame, label: str = "is_secret", seed: int = 7) -> RandomForestClassificationModel | None:
    """Fit the forest on about TRAINING_ROWS labelled findings (columns of `find_candidates` and a boolean label).

    Rows without a label are left out; with none left there is nothing to learn and the result is None.
    """
    known = labelled.where(F.col(label).isNotNull())
    rows = known.count()
    if not rows:
        return None
    picked = known.where(F.pmod(F.xxhash64("value", "before", F.lit(seed)), F.lit(1_000_003)) < min(1.0, TRAINING_ROWS / rows) * 1_000_003)
    table = with_features(picked).withColumn("label", F.col(label).cast("double"))
    forest = RandomForestClassifier(featuresCol="inputs", labelCol="label", numTrees=30, maxDepth=6, seed=seed)
    return forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="inputs").transform(table).select("inputs", "label"))


def judge(candidates: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """Add `probability` (of being a credential) and `is_secret` (at least one half).

    Without a forest every candidate stays a finding, with a null probability.
    """
    if forest is None:
        return candidates.withColumn("probability", F.lit(None).cast("double")).withColumn("is_secret", F.lit(True))
    inputs = VectorAssembler(inputCols=FEATURES, outputCol="inputs").transform(with_features(candidates))
    chance: Column = F.get(vector_to_array("probability"), F.lit(1)) if forest.numClasses > 1 else F.lit(0.0)
    judged = forest.transform(inputs).withColumn("chance", chance)
    return judged.select(*candidates.columns, F.col("chance").alias("probability"), (F.col("chance") >= 0.5).alias("is_secret"))
