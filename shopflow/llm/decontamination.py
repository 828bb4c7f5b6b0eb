"""Finding benchmark questions in a corpus, also with other numbers, names or units.

Texts are turned into templates: numbers, names and units of measure become
placeholders, everything else is lower-cased.  Windows of five template words are
hashed and joined with those of the benchmark.  A question is found in a document if
the document has nearly all of its windows and fills its slots consistently, so that
a value that recurs in the question recurs in the document too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import broadcast_if_small, read_corpus, saved

WINDOW_WORDS = 5
MIN_SIMILARITY = 0.8
# Words besides placeholders that an item needs to be recognised with other values.
MIN_LITERALS = 3
BROADCAST_ROWS = 200_000

# Units of measure that may follow a number.
UNITS = ("mm cm dm m km in ft yd mi mg g kg t oz lb lbs ml cl l gal s sec min h hr hrs ms "
         "inch inches foot feet yard yards mile miles meter meters metre metres kilometers "
         "kilometres gram grams kilogram kilograms pound pounds ounce ounces liter liters litre "
         "litres gallon gallons second seconds minute minutes hour hours day days week weeks "
         "month months year years dollar dollars cent cents euro euros percent degrees").split()

WORD = r"\p{L}\p{M}\p{N}"
NUMBER_PATTERN = r"\d+(?:[.,]\d+)*"
UNIT_PATTERN = rf"(?i)(?<=0 |0)(?:{'|'.join(UNITS)})(?![{WORD}])"
# A capitalised word that does not start a sentence or a line.
NAME_PATTERN = rf"(?<=[{WORD},;] )\p{{Lu}}\p{{Ll}}+(?![{WORD}])"
NUMBER, NAME, UNIT = "0", "1", "2"
# Points and commas inside a number belong to it.
GAPS = rf"(?:[^{WORD}.,]|(?<!\d)[.,]|[.,](?!\d))+"
SLOT = rf"^[{NUMBER}{NAME}{UNIT}]+$"


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), GAPS), "")


def template_words(text: Column) -> Column:
    """The words of a text, with placeholders; as many as ``words`` has."""
    numbers = F.regexp_replace(text, NUMBER_PATTERN, NUMBER)
    units = F.regexp_replace(numbers, UNIT_PATTERN, UNIT)
    return words(F.regexp_replace(units, NAME_PATTERN, NAME))


def with_templates(texts: DataFrame) -> DataFrame:
    """Add ``template``, and ``named``, where names that start a sentence are placeholders too.

    A word that starts a sentence is a name if the text has it capitalised within one.
    """
    read = texts.withColumns({
        "template": template_words(F.col("text")),
        "cased": F.array_remove(F.split("text", GAPS), ""),
        "names": F.array_distinct(F.regexp_extract_all("text", F.lit(NAME_PATTERN), F.lit(0)))})

    def named(word: Column, at: Column) -> Column:
        cased = F.get("cased", at)
        return F.when((F.lower(cased) != cased) & F.array_contains("names", cased), NAME).otherwise(word)

    return read.withColumn("named", F.when(F.size("names") > 0, F.transform("template", named)).otherwise(
        F.col("template"))).drop("cased", "names")


def window_hashes(template: Column) -> Column:
    """A hash for every ``WINDOW_WORDS`` template words in a row."""
    places = F.sequence(F.lit(0), F.size(template) - WINDOW_WORDS)
    return F.when(F.size(template) >= WINDOW_WORDS, F.transform(
        places, lambda i: F.xxhash64(*(F.get(template, i + k) for k in range(WINDOW_WORDS)))))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each item's windows with their slots: place in the window and value there.

    Items of little but placeholders are ``exact``: their values have to be the same.  For
    others, windows of placeholders alone tell nothing and are left out.
    """
    items = with_templates(benchmark.select("item_id", "text")).select(
        "item_id", words(F.col("text")).alias("words"), F.col("named").alias("template"))
    literals = F.size(F.filter("template", lambda w: ~w.rlike(SLOT)))
    placed = items.select("item_id", "words", "template", (literals < MIN_LITERALS).alias("exact"),
                          F.posexplode(window_hashes(F.col("template"))).alias("item_at", "hash"))
    values = F.transform(F.slice("words", F.col("item_at") + 1, WINDOW_WORDS), lambda w, k: F.struct(
        k.alias("place"), w.alias("value"), F.get("template", F.col("item_at") + k).alias("word")))
    slots = F.filter(values, lambda v: v["word"].rlike(SLOT))
    chosen = placed.select("item_id", "exact", "item_at", "hash", slots.alias("slots")).where(
        F.col("exact") | (F.size("slots") < WINDOW_WORDS))
    sizes = chosen.groupBy("item_id").agg(F.countDistinct("item_at").alias("item_windows"))
    return chosen.join(sizes, "item_id")


def short_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Pairs for items shorter than a window, found as a whole; None without such items."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(
        F.size("words").between(1, WINDOW_WORDS - 1))
    lengths = [r.n for r in items.select(F.size("words").alias("n")).distinct().collect()]
    if not lengths:
        return None

    def runs(length: int) -> Column:
        places = F.sequence(F.lit(1), F.size("words") - length + 1)
        return F.when(F.size("words") >= length, F.transform(
            places, lambda i: F.xxhash64(F.slice("words", i, length)))).otherwise(
            F.array().cast("array<long>"))

    found = docs.select("doc_id", words(F.col("text")).alias("words")).select(
        "doc_id", F.explode(F.flatten(F.array(*map(runs, lengths)))).alias("hash"))
    known = items.select("item_id", F.xxhash64("words").alias("hash"))
    return found.join(broadcast_if_small(known, BROADCAST_ROWS), "hash").select(
        "doc_id", "item_id", F.lit(1.0).alias("similarity"), F.lit(False).alias("reparameterised")).distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame,
                 min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``doc_id``, ``item_id``, ``similarity`` (the share of the item's windows
    found with consistent slots, at least ``min_similarity``) and ``reparameterised``
    (whether any value differs).  Items of fewer than five words, or of little but
    placeholders, are found with their own values only.  Null or empty texts match nothing.  Repeated rows give one pair.  Needs ``doc_id`` and ``text`` of the
    documents, ``item_id`` and ``text`` of the benchmark.
    """
    known = broadcast_if_small(saved(benchmark_windows(benchmark), "benchmark"), BROADCAST_ROWS)
    # templates are columns of their own, so as to be made once for all windows
    hashed = with_templates(docs.select("doc_id", "text")).select(
        "doc_id", "text", window_hashes(F.col("template")).alias("plain"),
        F.when(F.col("named") != F.col("template"), window_hashes(F.col("named"))).alias("named"))
    # whether the item has a name at the start of a sentence is unknown, so both readings count
    other = F.filter(F.transform("named", lambda h, i: F.struct(i.alias("doc_at"), h.alias("hash"))),
                     lambda w: w["hash"] != F.get("plain", w["doc_at"]))
    plain = F.transform("plain", lambda h, i: F.struct(i.alias("doc_at"), h.alias("hash")))
    windows = hashed.select("doc_id", "text", F.inline(F.when(F.col("named").isNull(), plain).otherwise(
        F.concat(plain, other))))
    filled = F.transform("slots", lambda s: F.struct(
        s["value"].alias("item"),
        F.get(words(F.col("text")), F.col("doc_at") + s["place"]).alias("doc")))
    met = windows.join(known, "hash").select(
        "doc_id", "item_id", "item_windows", "exact", "item_at",
        (F.col("doc_at") - F.col("item_at")).alias("shift"),
        F.when(F.size("slots") > 0, filled).otherwise(F.array().cast(
            "array<struct<item:string,doc:string>>")).alias("filled")).where(
        ~F.col("exact") | F.forall("filled", lambda s: s["item"] == s["doc"]))
    # one occurrence of an item: its windows at one distance from their places in the item
    places = met.groupBy("doc_id", "item_id", "item_windows", "shift").agg(
        F.collect_set("item_at").alias("found"),
        F.array_distinct(F.flatten(F.collect_set("filled"))).alias("filled"))
    consistent = places.where(
        F.size("filled") == F.size(F.array_distinct(F.col("filled")["item"])))
    pairs = consistent.groupBy("doc_id", "item_id", "item_windows").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("found")))).alias("found"),
        F.max(F.exists("filled", lambda s: s["item"] != s["doc"])).alias("reparameterised"))
    similar = pairs.withColumn("similarity", F.col("found") / F.col("item_windows")).where(
        F.col("similarity") >= min_similarity).select(
        "doc_id", "item_id", "similarity", "reparameterised")
    short = short_items(docs, benchmark)
    return similar if short is None else similar.unionByName(short)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    found = saved(contaminated(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(broadcast_if_small(found, BROADCAST_ROWS), "doc_id", "left_anti").select(
        *docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contaminated(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark"))
