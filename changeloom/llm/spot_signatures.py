"""Document fingerprints from spot signatures, robust against changes around the text proper.

Common words are spread evenly over running text but are rare in menus and
lists. Each run of them anchors a signature: the chain of the next content
words. A text's signatures form a set; two texts are as alike as their sets
(Jaccard).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changeloom.llm.tables import stage

# Very common words of English, German, French and Spanish.
ANCHORS = [
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "aux", "dans", "du", "elle", "est", "et", "la", "le", "les", "ou", "par", "pas", "pour", "que", "qui", "sur", "un", "une",
    "con", "de", "del", "el", "en", "es", "las", "los", "no", "para", "por", "se", "su", "una", "y",
]
CHAIN_WORDS = 2
# Anchors taken as one run; a longer run counts as several.
LONGEST_RUN = 8
BUCKET_ROWS = 128
CELLS = 4096
MAX_BUCKETS = 65_536


def _anchor_pattern() -> str:
    """A run of anchors, each followed by a space; grouped by first letter, which spares most comparisons."""
    initials = sorted({word[0] for word in ANCHORS})
    groups = (f"{i}(?:{'|'.join(word[1:] for word in ANCHORS if word[0] == i)}) " for i in initials)
    return f"(?<= )(?:{'|'.join(groups)}){{1,{LONGEST_RUN}}}+"


def signatures(text: Column) -> Column:
    """Set of a text's spot signatures as hashes.

    Texts too short to have one are represented by their words, and texts
    without words by themselves, so that only equal ones of them are alike.
    A null text counts as an empty one.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(whole), r"[^\p{L}\p{N}]+", " "), F.lit(" "))

    def chains(pieces: Column) -> Column:
        """`pieces` are the words between anchors; the first lie before any anchor."""
        following = lambda piece, i: F.concat(piece, F.coalesce(F.get(pieces, i + 2), F.lit("")))
        return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), lambda piece, i: F.xxhash64(F.substring_index(following(piece, i), " ", CHAIN_WORDS)))

    def or_words(spots: Column) -> Column:
        plain = F.split(F.when(words.rlike("[^ ]"), F.trim(words)).otherwise(whole), " ")
        return F.when(F.size(spots) > 0, spots).otherwise(F.transform(plain, lambda w: F.xxhash64(w, F.lit("word"))))

    # Each step is bound to a lambda's variable, so that it is computed once per text.
    found = F.transform(F.array(F.split(words, _anchor_pattern())), chains)
    return F.array_distinct(F.get(F.transform(found, or_words), F.lit(0)))


def fingerprint(spots: Column) -> Column:
    """Short name of a signature set: equal sets have equal names."""
    return F.md5(F.concat_ws(",", F.transform(F.array_sort(spots), lambda h: F.hex(h))))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets."""
    shared = F.size(F.array_intersect(a, b))
    return shared / F.greatest(F.size(a) + F.size(b) - shared, F.lit(1))


def alike_pairs(sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs (a, b, similarity) of different fingerprints whose sets are at least `threshold` alike.

    `sets` has distinct rows (fingerprint, spots). Sets are partitioned by
    length on a scale where alike ones are at most one step apart. Signatures
    are ordered from rare to common; alike sets share one among the first few
    (all but threshold x length), so only those meet, and lengths that rule
    out the threshold are pruned before the sets are compared.
    """
    each = sets.select("fingerprint", F.size("spots").alias("n"), F.explode("spots").alias("spot"))
    rarity = each.groupBy("spot").agg(F.count("*").alias("uses"))
    ordered = each.join(rarity, "spot").groupBy("fingerprint", "n").agg(F.array_sort(F.collect_list(F.struct("uses", "spot"))).alias("spots"))
    first = F.slice("spots", F.lit(1), (F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1).cast("int"))
    step = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(1 / threshold)) + 1e-9)
    keyed = stage(ordered.select("fingerprint", "n", step.alias("step"), F.explode(first).alias("rare")).select("fingerprint", "n", "step", "rare.spot"), "rare-signatures")
    a, b = keyed.alias("a"), keyed.select("fingerprint", "n", F.explode(F.array(F.col("step"), F.col("step") + 1)).alias("step"), "spot").alias("b")
    met = (F.col("a.spot") == F.col("b.spot")) & (F.col("a.step") == F.col("b.step")) & (F.col("b.n") >= F.col("a.n") * threshold)
    once = (F.col("b.n") < F.col("a.n")) | ((F.col("b.n") == F.col("a.n")) & (F.col("a.fingerprint") < F.col("b.fingerprint")))
    pairs = a.join(b, met & once).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()
    left, right = (sets.select(F.col("fingerprint").alias(x), F.col("spots").alias(f"{x}_spots")) for x in "ab")
    compared = pairs.join(left, "a").join(right, "b").select("a", "b", likeness(F.col("a_spots"), F.col("b_spots")).alias("similarity"))
    return compared.where(F.col("similarity") >= threshold)


def key_ranges(docs: DataFrame, key: str) -> Column:
    """Number of the range of about BUCKET_ROWS rows that an integer key falls into, rising with the key.

    The keys are counted in CELLS cells of equal width; sparse neighbours share
    a range and dense cells are cut into several. Null keys have a null range.
    """
    low, high, rows = docs.agg(F.min(key), F.max(key), F.count(key)).first()
    width = ((high or 0) - (low or 0)) // CELLS + 1
    cell = F.floor((F.col(key) - (low or 0)) / width).cast("int")
    held = {r["cell"]: r["count"] for r in docs.where(F.col(key).isNotNull()).groupBy(cell.alias("cell")).count().collect()}
    share = max(BUCKET_ROWS, rows / MAX_BUCKETS)
    starts, parts, last, filled = [], [], 0, 0
    for i in range(CELLS):
        count = held.get(i, 0)
        if filled + count > share:
            last, filled = last + 1, 0
        starts.append(last)
        parts.append(max(1, min(width, int(count / share))))
        filled += count
        last += parts[-1] - 1
    within = (F.col(key) - (low or 0)) - cell * F.lit(width)
    return F.get(F.lit(starts), cell) + F.floor(within * F.get(F.lit(parts), cell) / width)


def with_neighbour(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Signatures of every text and of the text that follows it in descending order of an integer `key`.

    Returns (key, text, spots, next_text, next_spots). The last document is
    followed by the first. Equal keys follow each other in the order of their
    texts; rows with a null key come last, in an order given by their texts.
    Ranges of keys are ordered side by side, and each borrows the first row of
    the range after it, so that texts are shuffled only once.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    ranges = F.coalesce(key_ranges(texts, "key"), -1 - F.pmod(F.xxhash64("text"), F.lit(CELLS)))
    placed = texts.withColumn("range", ranges)
    heads = placed.where("key IS NOT NULL").groupBy("range").agg(F.max("key").alias("key"))
    keyed_heads = heads.join(texts.where("key IS NOT NULL"), "key").groupBy("range").agg(F.min("text").alias("text"))
    other_heads = placed.where("key IS NULL").groupBy("range").agg(F.min("text").alias("text"))
    first = stage(keyed_heads.union(other_heads), "range-heads")
    order = Window.orderBy(F.desc("range"))
    before = first.select("range", F.lag("range").over(order).alias("before"))
    last = first.agg(F.min("range")).first()[0]
    borrowed = first.join(before, "range").select(F.lit(None).cast("long").alias("key"), "text", F.coalesce("before", F.lit(last)).alias("range"), F.lit(True).alias("borrowed"))
    inside = Window.partitionBy("range").orderBy("borrowed", F.desc("key"), "text")
    led = placed.withColumn("borrowed", F.lit(False)).union(borrowed).withColumn("next_text", F.lead("text").over(inside))
    both = led.withColumn("spots", signatures(F.col("text"))).withColumn("next_spots", F.lead("spots").over(inside))
    return both.where("NOT borrowed").select(F.col("key").alias(key), "text", "spots", "next_text", "next_spots")


def half_replaced(text: Column, following: Column) -> Column:
    """`text` with its last half (rounded down) replaced by as many first characters of `following`."""
    half = F.floor(F.char_length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - half), F.substring(following, F.lit(1), half))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and how it holds against an edit and against another document.

    The edited text has its last half replaced by the beginning of the next
    document. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    edited = with_neighbour(docs).withColumn("edited", half_replaced(F.col("text"), F.col("next_text"))).withColumn("edited_spots", signatures(F.col("edited")))
    return edited.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("spots")).alias("fingerprint"),
        fingerprint(F.col("edited_spots")).alias("edited_fingerprint"), likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
    )
