"""Document fingerprints from word chains that follow common words.

Common words anchor the signature: each run of them is followed by a chain
of content words, and the set of hashed chains is the fingerprint. Menus and
lists hold few common words and add little to it. Two sets are compared by
Jaccard similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.ranges import range_count, range_index, sampled_splitters
from orderlens.llm.support import words

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der die ein eine im ist mit nicht sich und von zu "
    "au avec ce dans des du elle en est et la le les ne par pas pour que qui sur un une "
    "con del el las lo los no para por se su una y"
).split()

#: Content words in a chain.
CHAIN_WORDS = 2
#: Length in characters from which each word of a run is also a chain of its
#: own. Tables and keyword lists have few common words to anchor chains.
LONG_RUN = 80
#: Signatures kept in the text form of a set.
SKETCH = 64
#: Bytes of text that one task should sort to find each document's successor.
RANGE_BYTES = 256 << 20


def with_signatures(df: DataFrame, texts: dict[str, str], anchors: list[str] | None = None,
                    chain_words: int = CHAIN_WORDS) -> DataFrame:
    """Add a set of signatures for each text column; ``texts`` maps new names to text columns.

    A set holds the sorted hashes of all chains; the start of a text is an
    anchor too. A text of common words only, or without words, has the hash
    of the whole text as its one signature. Null and empty texts have none.
    """
    split_at = _any_of(anchors or ANCHORS)
    runs = {name: F.array_remove(F.transform(F.split(F.concat(
        F.lit(" "), F.array_join(words(F.col(text)), " "), F.lit(" ")), split_at), lambda run: F.trim(run)), "")
        for name, text in texts.items()}
    # The runs are columns of their own, so that chains look up later runs without splitting again.
    split = df.withColumns(runs)
    hashed = split.withColumns({name: F.sort_array(F.array_distinct(_chains(name, chain_words))) for name in texts})
    return hashed.withColumns({name: F.when(F.size(name) > 0, F.col(name)).when(
        F.length(text) > 0, F.array(F.xxhash64(text))).otherwise(F.array().cast("array<bigint>"))
        for name, text in texts.items()})


def _any_of(anchors: list[str]) -> str:
    """Pattern of a space and a whole word of the list. Words are grouped by first letter, to fail early."""
    first = sorted({a[0] for a in anchors})
    return f" (?:{'|'.join(f'{c}(?:{"|".join(a[1:] for a in anchors if a[0] == c)})' for c in first)})(?= )"


def _chains(runs: str, chain_words: int) -> Column:
    """Hashed chains from the start of each run on, over later runs if it is short; words of long runs."""
    later = range(1, chain_words)

    def first(run: Column, i: Column) -> Column:
        return F.xxhash64(F.substring_index(
            F.concat_ws(" ", run, *[F.get(runs, i + n) for n in later]), " ", chain_words))

    heads = F.transform(runs, first)
    long_runs = F.filter(runs, lambda run: F.length(run) > LONG_RUN)
    single = F.transform(long_runs, lambda run: F.transform(
        F.split(run, " "), lambda word: F.xxhash64(word)))
    return F.concat(heads, F.flatten(single))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets; two empty sets are alike."""
    both = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(both / (total - both))


def digest(signature: Column) -> Column:
    """Text form of a set: its length, a hash of all signatures, and the first half of each of the smallest ones.

    Two texts have equal forms if their sets are equal; ``digest_likeness`` compares others.
    """
    smallest = F.transform(F.slice(signature, 1, SKETCH), lambda s: F.lower(F.lpad(
        F.hex(F.shiftright(s, 32) + F.lit(1 << 31)), 8, "0")))
    whole = F.md5(F.array_join(signature.cast("array<string>"), ",").cast("binary"))
    return F.concat_ws("-", F.size(signature), whole, F.array_join(smallest, ","))


def digest_likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets from their text forms; an estimate for sets of more than ``SKETCH``."""
    x, y = (F.array_remove(F.split(F.substring_index(d, "-", -1), ","), "") for d in (a, b))
    joint = F.slice(F.array_sort(F.array_union(x, y)), 1, SKETCH)
    both = F.size(F.array_intersect(joint, F.array_intersect(x, y)))
    return F.when(F.size(joint) == 0, 1.0).otherwise(both / F.size(joint))


def with_next_text(docs: DataFrame, text: str = "text", key: str = "doc_id",
                   name: str = "next_text") -> DataFrame:
    """Key and text of each document and the text of the next one by ascending key.

    The first document follows the last. Null texts count as empty, null keys
    come first, and rows with equal keys are ordered by a hash of their text.
    Keys are integers. Rows are sorted range by range; the first row of each
    range is also sent to the range before it.
    """
    plain = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias(text))
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    tie = F.xxhash64(text)
    size = F.octet_length(text) + 16
    total = plain.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    n_ranges = range_count(docs.sparkSession, total, RANGE_BYTES)
    cuts = sampled_splitters(plain, order, tie, size, total, n_ranges)
    ranged = plain.withColumns({"__a": order, "__b": tie, "__range": range_index(order, tie, cuts)})
    heads = ranged.groupBy("__range").agg(F.min(F.struct("__a", "__b")).alias("__head"))
    around = Window.orderBy("__range")
    last = F.max("__range").over(Window.partitionBy())
    heads = heads.withColumn("__before", F.coalesce(F.lag("__range").over(around), last))
    is_head = F.struct("__a", "__b") == F.col("__head")
    own = F.struct(F.col("__range").alias("r"), F.lit(0).alias("guest"))
    also = F.struct(F.col("__before").alias("r"), F.lit(1).alias("guest"))
    sent = ranged.join(F.broadcast(heads), "__range").select(
        key, text, "__a", "__b", F.explode(F.when(is_head, F.array(own, also)).otherwise(F.array(own))).alias("to"))
    follow = Window.partitionBy("to.r").orderBy("to.guest", "__a", "__b")
    return sent.withColumn(name, F.lead(text).over(follow)).where("to.guest = 0").select(key, text, name)


def edit_report(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprints of each text and of an edited one, and how alike they are.

    The edited text has its last half (rounded down) replaced by as many
    characters from the start of the next document, or by all of it if it is
    shorter. Returns ``key``, ``n_chars``, ``edited``, the signature sets
    ``own``, ``changed`` and ``next``, ``near_edited`` and ``near_next``.
    """
    n = F.length(text)
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    paired = with_next_text(docs, text, key).select(
        F.col(key).alias("key"), text, "next_text", n.cast("long").alias("n_chars"), edited.alias("edited"))
    signed = with_signatures(paired, {"own": text, "changed": "edited", "next": "next_text"})
    return signed.withColumns({"near_edited": likeness(F.col("own"), F.col("changed")),
                               "near_next": likeness(F.col("own"), F.col("next"))}).drop(text, "next_text")
