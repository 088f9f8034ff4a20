"""Benchmark decontamination by templates, in DataFrame functions only.

Numbers, names and units become typed placeholders, so that a question asked again with
other values keeps its template.  Windows of template words are hashed and joined.  Where
enough of an item's windows stand at one offset in a document, the values in the slots are
compared: each value of the item must always turn into the same value in the document.
A passage that merely has the same shape fails that test.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.plans.workspace import new_run_folder
from gridloss.sources.tables import read_table

WINDOW_WORDS = 8
MIN_SHARE = 0.5
# Joined sides with at most so many small rows are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000

# Unit words that become a placeholder after a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l s sec min h hr hrs ms day days hour hours minute minutes second"
    " seconds week weeks month months year years meter meters metre metres mile miles inch inches foot feet gram grams"
    " pound pounds liter liters litre litres dollar dollars euro euros cent cents percent degrees w kw mw gw wh kwh mwh"
    " gwh v a hz kb mb gb tb"
).split()
PUNCTUATION = ".,;:!?\"'()[]“”‘’«»¿¡"
SLOTS = ("<name>", "<number>", "<unit>")

# Words that are no names when a sentence opens with them.
COMMON_WORDS = (
    "the this that these those there then what which who whom whose when where why how if in on at by for from to of"
    " with without and or but so as an it its he she they we you his her their our your my is are was were do does did"
    " has have had can could would should not no some any each every all both after before during between while because"
    " since until der die das ein eine wie wer wo wann warum wenn im le la les un une que qui quel quelle comment"
    " combien el los las una qué cuál cuánto cuántos cómo os um uma qual quantos quando como se si"
).split()
_NAME = (
    rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?<!\p{{L}}-)(?!(?:{'|'.join(w.capitalize() for w in COMMON_WORDS)})(?!\p{{L}}))"
    # Possessive loops: others would need stack for every part of a very long run.
    r"\p{Lu}\p{Ll}\p{L}*+(?:-\p{L}++)*+"
)
# Stands for the space between the words of one name.
JOINER = "\u00a0"
# Characters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def _units(text: Column) -> Column:
    """``text`` with a name of several words as one word, and each character of unspaced scripts as one."""
    return F.regexp_replace(F.regexp_replace(text, _UNSPACED, " $0 "), rf"({_NAME}) +(?={_NAME})", f"$1{JOINER}")


def _words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), "[ \\t-\\r]+", -1)


def template(text: Column) -> Column:
    """``text``, in which names are joined, with one template word for each of its words.

    A name is one or more capitalised words other than ``COMMON_WORDS``; digits with their
    separators and signs are a number; a unit follows a number.  Other words are in lower
    case, without punctuation.
    """
    named = F.regexp_replace(text, rf"{_NAME}(?:{JOINER}{_NAME})*+", "<name>")
    plain = F.translate(F.lower(named), PUNCTUATION, "")
    numbers = F.regexp_replace(plain, r"[$€£+-]*\p{Nd}[\p{Nd}/%-]*", "<number>")
    return F.regexp_replace(numbers, rf"(?<=<number>[ \t-\r])(?:{'|'.join(UNITS)})(?![^ \t-\r])", "<unit>")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, worked out once per row and not again in each step of inner loops."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _windows(words: str | Column, size: int | Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - size + 1)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.when(F.size(words) >= size, hashes).otherwise(F.array().cast("array<long>"))


def _joined_side(rows: DataFrame, n: int) -> DataFrame:
    return F.broadcast(rows) if n <= BROADCAST_ROWS else rows


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, min_share: float = MIN_SHARE
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``.
    Returns ``doc_id``, ``item_id``, ``n_windows`` (windows of the item found at the best
    offset), ``share`` (of the item's windows) and ``n_changed`` (slots with other values
    than the item's), one row per pair.

    A pair needs ``min_share`` of the item's windows at one offset, with consistent slots.
    Upper and lower case make no difference in the values, nor for copies all in one case.
    An item shorter than ``window`` words is one window of its own length; if half of its
    words or more are slots, their values must be the same too.
    NULL texts, texts without words, and rows without an id never match;
    rows that repeat an id give one pair.  Items with the same text are each reported.
    """
    spark = docs.sparkSession
    path = new_run_folder(spark, "contamination")
    items = benchmark.where("item_id is not null and text is not null").select(
        "item_id", F.lit(False).alias("small"), _units(F.col("text")).alias("item_text")
    ).withColumn("words", _words(template(F.col("item_text"))))
    telling = (F.size("words") >= window) | (2 * F.size(F.filter("words", lambda w: w.isin(*SLOTS))) < F.size("words"))
    items = items.withColumn("telling", telling)
    # A copy in small or capital letters shows no names: it has the template of the item in small letters.
    small = items.where("telling and array_contains(words, '<name>')").select(
        "item_id", F.lit(True).alias("small"), F.lower(F.replace("item_text", F.lit(JOINER), F.lit(" "))).alias("item_text"), "telling"
    )
    items = items.unionByName(small.withColumn("words", _words(template(F.col("item_text")))))
    items = items.where("array_join(words, '') <> ''").withColumn("size", F.least(F.lit(window), F.size("words")))
    items.select(
        "item_id", "small", "size", (F.size("words") - F.col("size") + 1).alias("n_item"),
        F.posexplode(_windows("words", F.col("size"))).alias("at", "hash"),
    ).write.parquet(f"{path}/item_windows")
    item_windows = spark.read.parquet(f"{path}/item_windows")
    sizes = sorted(r["size"] for r in item_windows.select("size").distinct().collect()) or [window]

    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    doc_windows = texts.select("doc_id", _words(template(_units(F.col("text")))).alias("words"))
    # Windows of each length that items have; most benchmarks have one.
    doc_windows = doc_windows.withColumn("size", F.explode(F.array(*map(F.lit, sizes)))).select(
        "doc_id", F.posexplode(_windows("words", F.col("size"))).alias("doc_at", "hash")
    )
    offset = (F.col("doc_at") - F.col("at")).alias("offset")
    (
        doc_windows.join(_joined_side(item_windows, item_windows.count()), "hash")
        .groupBy("doc_id", "item_id", "small", "n_item", offset)
        .agg(F.count_distinct("at").alias("n_windows"))
        .where(F.col("n_windows") >= min_share * F.col("n_item"))
        .write.parquet(f"{path}/aligned")
    )
    aligned = spark.read.parquet(f"{path}/aligned")

    bare = lambda text: _words(F.lower(F.translate(text, PUNCTUATION, "")))
    # A name may be given in full once and in part elsewhere.
    parts = lambda value: F.split(value, JOINER)
    same = lambda a, b: (a == b) | F.arrays_overlap(parts(a), parts(b))

    def slots(r: Column) -> Column:
        """Values in the slots of the item's windows that the document has at this offset."""
        starts = F.filter(
            F.sequence(F.lit(0), F.col("n_item") - 1),
            lambda a: F.get(r["item_hashes"], a) == F.get(r["doc_hashes"], a + F.col("offset")),
        )
        inside = F.array_distinct(F.flatten(F.transform(starts, lambda a: F.sequence(a, a + F.col("size") - 1))))
        return F.array_distinct(F.transform(
            F.filter(inside, lambda i: F.get("words", i).isin(*SLOTS)),
            lambda i: F.struct(F.get(r["item_words"], i).alias("item"), F.get(r["doc_words"], i + F.col("offset")).alias("doc")),
        ))

    def compared(pairs: Column) -> Column:
        agree = lambda s, t: (s["item"] != t["item"]) | same(s["doc"], t["doc"])
        return F.struct(
            F.forall(pairs, lambda s: F.forall(pairs, lambda t: agree(s, t))).alias("consistent"),
            F.size(F.filter(pairs, lambda s: ~same(s["item"], s["doc"]))).alias("n_changed"),
        )

    units = _units(F.col("text"))
    both = F.struct(
        _windows("words", F.col("size")).alias("item_hashes"), bare(F.col("item_text")).alias("item_words"),
        _once(_words(template(units)), lambda w: _windows(w, F.col("size"))).alias("doc_hashes"), bare(units).alias("doc_words"),
    )
    held = (
        texts.join(_joined_side(aligned, aligned.count()), "doc_id")
        .join(items, ["item_id", "small"])
        .select("doc_id", "item_id", "n_windows", (F.col("n_windows") / F.col("n_item")).alias("share"),
                "telling", _once(_once(both, slots), compared).alias("values"))
        .where("values.consistent and (telling or values.n_changed = 0)")
        .select("doc_id", "item_id", "n_windows", "share", "values.n_changed")
    )
    best = F.max(F.struct("n_windows", "share", (-F.col("n_changed")).alias("unchanged"))).alias("best")
    return held.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.n_windows", "best.share", (-F.col("best.unchanged")).alias("n_changed")
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the ids of those items."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("share").alias("share"),
        F.sum("n_changed").alias("n_changed"),
    )
