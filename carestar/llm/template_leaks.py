"""Benchmark leaks found by template, so that a question with other numbers or names is found too.

Benchmark items and documents are compared in three forms, in windows of WINDOW words at every word:

* as they stand, in lower case;
* as a template: numbers, the units after them, and names (capitalised words inside a sentence) are
  replaced by typed placeholders;
* as a template in which the first word of each sentence is a placeholder too, since it may be a name.

Windows that match are put together for each document, item and offset. A match by template counts if its
slots are consistent: what stood in the item for one value stands in the document for one value. Slots are
compared in the windows that match, so those in the outermost words of a passage may stay unseen. A run of
COPY words that are equal as they stand, or the whole of a shorter item, is a copy. It counts whatever the
other slots say, unless every value of the item was changed, and not consistently: that is another question.

Items of fewer than WINDOW words are found only where all their words stand in a row, so an item of one word
is found wherever that word stands. Null and empty texts match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
#: So many words in a row that are equal as they stand make a copy.
COPY = 13
#: A template window needs so many words that are not placeholders, or it would match anything.
MIN_LITERALS = 5
#: Benchmark windows are broadcast up to this number (about 300 bytes each); beyond it both sides are shuffled.
MAX_BROADCAST = 500_000
#: The forms in which windows are compared.
PLAIN, TEMPLATE, FIRST_WORDS = 0, 1, 2
NUMBER, UNIT, NAME = "#", "@", "~"
#: What separates words: white space and punctuation.
_GAP = r"[\s.,;:!?\"()\[\]{}]+"
#: Units that may follow a number, in the singular; a plural s is allowed.
_UNITS = ("km|cm|mm|m|kg|g|mg|lb|oz|l|ml|mph|kmh|mile|meter|metre|foot|feet|inch|inches|yard|liter|litre|gallon|pound|"
          "ounce|gram|ton|second|minute|hour|day|week|month|year|cent|dollar|euro|degree|percent")


def plain_words(text: Column) -> Column:
    """The words in lower case, without punctuation marks."""
    return F.array_remove(F.split(F.lower(text), _GAP), "")


def template_words(text: Column, first_words: bool = False) -> Column:
    """The words of ``plain_words`` with numbers, units and names as placeholders.

    With ``first_words``, capitalised words that begin a sentence count as names too.
    """
    numbered = F.regexp_replace(text, r"\d+", NUMBER)
    measured = F.regexp_replace(numbered, rf"{NUMBER}( ?)(?:{_UNITS})s?(?![\p{{L}}\p{{N}}])", f"{NUMBER}$1{UNIT}")
    # A name is a capitalised word that does not begin a sentence; words all in capitals are ordinary.
    named = F.regexp_replace(F.when(text.rlike("[0-9]"), measured).otherwise(text),
                             r"\p{Lu}(?=\p{Ll})(?<=[^.!?:]\s.)[^\s.,;:!?\"()\[\]{}]*", NAME)
    if first_words:
        named = F.regexp_replace(named, r"\p{Lu}(?=\p{Ll})(?<![\p{L}\p{N}].)[^\s.,;:!?\"()\[\]{}]*", NAME)
    return plain_words(named)


def windows(texts: DataFrame, key: str, short: list[int]) -> DataFrame:
    """Every window of each text in each form, and its plain windows of the ``short`` sizes.

    ``key``, ``form``, ``pos``, ``hash``, ``n_windows`` (of this form and size in the text), ``template`` and ``plain``.
    """
    form = lambda kind, words, template, size=WINDOW: F.struct(
        F.lit(kind).alias("form"), F.lit(size).alias("size"), F.col(words).alias("words"), F.col(template).alias("template"))
    forms = F.array(form(PLAIN, "plain", "template"), form(TEMPLATE, "template", "template"),
                    form(FIRST_WORDS, "first_words", "first_words"), *[form(PLAIN, "plain", "template", n) for n in short])
    size, text = F.col("f.size"), F.col("text")
    word = lambda k: F.when(size > k, F.get("f.words", F.col("pos") + k))
    part = lambda words: F.slice(words, F.col("pos") + 1, size)
    return (texts.select(key, plain_words(text).alias("plain"), template_words(text).alias("template"),
                         template_words(text, first_words=True).alias("first_words"))
            .select(key, "plain", F.explode(forms).alias("f"))
            .withColumn("n_windows", F.size("f.words") - size + 1).where("n_windows > 0")
            .select(key, "plain", "f", "n_windows", F.explode(F.sequence(F.lit(0), F.col("n_windows") - 1)).alias("pos"))
            .select(key, "f.form", "pos", F.xxhash64("f.form", "f.size", *map(word, range(WINDOW))).alias("hash"), "n_windows",
                    part("f.template").alias("template"), part("plain").alias("plain")))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other values in its slots.

    ``doc_id``, ``item_id``, ``first_word`` (where the match begins), ``n_windows`` (windows matched)
    and ``n_changed`` (slot values that differ from the item's): one row for each document and item,
    for the offset with most windows. Rows without an id are left out.
    """
    benchmark = benchmark.where(F.col("item_id").isNotNull())
    n_words = F.size(plain_words(F.col("text")))
    short = sorted(r["n"] for r in benchmark.select(n_words.alias("n")).where(f"n > 0 and n < {WINDOW}").distinct().collect())
    is_slot = lambda w: w.isin(NUMBER, UNIT, NAME)
    literals = F.size(F.filter("template", lambda w: ~is_slot(w)))
    # A plain window of fewer words stands for a whole item.
    items = (windows(benchmark, "item_id", short)
             .where(F.when(F.col("form") == PLAIN, (F.size("plain") == WINDOW) | (F.col("n_windows") == 1)).otherwise(literals >= MIN_LITERALS))
             .select("item_id", "form", "hash", F.col("pos").alias("item_pos"), F.col("template").alias("item_template"),
                     F.col("plain").alias("item_plain"), F.least("n_windows", F.lit(COPY - WINDOW + 1)).alias("needed")))
    if items.select("hash").limit(MAX_BROADCAST + 1).count() <= MAX_BROADCAST:
        items = F.broadcast(items)
    met = windows(docs.where(F.col("doc_id").isNotNull()), "doc_id", short).select("doc_id", "pos", "hash", "plain").join(items, "hash")
    slot = lambda kind, pair: F.struct(kind.alias("kind"), pair["item_plain"].alias("was"), pair["plain"].alias("now"))
    slots = F.filter(F.zip_with("item_template", F.arrays_zip("item_plain", "plain"), slot), lambda s: is_slot(s["kind"]))
    of = lambda form, value: F.collect_set(F.when(F.col("form") == form, F.col(value)))
    runs = (met.select("doc_id", "item_id", "form", "pos", "needed", (F.col("pos") - F.col("item_pos")).alias("shift"), slots.alias("slots"))
            .groupBy("doc_id", "item_id", "shift")
            .agg(F.size(F.collect_set("pos")).alias("n_windows"), F.min("pos").alias("first_word"), F.max("needed").alias("needed"),
                 F.sort_array(of(PLAIN, "pos")).alias("equal"),
                 F.max((F.col("form") == PLAIN) & (F.size("slots") > 0)).alias("value_kept"),
                 *[F.max(F.col("form") == form).alias(f"met_{form}") for form in (TEMPLATE, FIRST_WORDS)],
                 *[F.array_distinct(F.flatten(of(form, "slots"))).alias(f"slots_{form}") for form in (TEMPLATE, FIRST_WORDS)]))
    consistent = lambda slots: F.size(F.array_distinct(F.transform(slots, lambda s: F.struct(s["kind"], s["was"])))) == F.size(slots)
    more = F.col("needed") - 1
    copied = F.exists(F.filter("equal", lambda p, k: F.get("equal", k + more) == p + more), lambda p: p >= 0)
    by_template = F.col(f"met_{TEMPLATE}") | (F.col(f"met_{FIRST_WORDS}") & consistent(f"slots_{FIRST_WORDS}"))
    leaks = runs.where((copied & F.col("value_kept")) | (consistent(f"slots_{TEMPLATE}") & (copied | by_template)))
    changed = F.size(F.filter(F.array_union(f"slots_{TEMPLATE}", f"slots_{FIRST_WORDS}"), lambda s: s["was"] != s["now"]))
    return (leaks.withColumn("n_changed", changed)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("n_windows", (-F.col("first_word")).alias("back"), "n_changed")).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.back")).alias("first_word"), "best.n_windows", "best.n_changed"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` less the documents that hold a benchmark item; rows without an id stay."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
