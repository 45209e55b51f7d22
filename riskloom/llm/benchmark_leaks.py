"""Benchmark items in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, capitalised words and units become
typed slots. Windows with few other words keep their words, as their templates would
fit too much. Equal windows are found by a hash join; then the slots
are compared. In a re-parameterised question each value of the item that changes
gets the same new value wherever it changes. A long enough stretch that is copied
word for word counts whatever happens to the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.words import unused
from riskloom.operators.joins import bounded_broadcast
from riskloom.session import ensure_checkpoint_dir

#: Words of a window, a power of two.
WINDOW = 8
#: Windows with fewer words that aren't slots must be equal word for word.
LITERALS = 3
#: Words of an item, or all of a shorter one, that a document must repeat.
LEAST_WORDS = 13
#: Items with fewer words occur by chance and match nothing.
SHORTEST_ITEM = 4

UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml l s sec min h hr hrs ms hz khz mhz ghz kb mb gb tb "
    "meter meters metre metres kilometer kilometers kilometre kilometres mile miles inch inches foot feet yard yards "
    "gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros usd eur percent degree degrees"
).split()

# 1: number, 2: name, 3: unit; other words by their hash. Words compare by bytes, so
# those before ':' start with a digit, and those before 'a' or from 'À' to 'Þ' with a capital.
TEMPLATE = f"""
    transform(tokens, x -> case
      when x < ':' then 1L
      when x < 'a' or (x >= 'À' and x < 'ß') then 2L
      when x in ({", ".join(f"'{u}'" for u in UNITS)}) then 3L
      else xxhash64(x) end)
"""


def tokens() -> Column:
    return F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[^\p{L}\p{M}\p{N}]+"), "").alias("tokens")


def windows(texts: DataFrame, *keys: str) -> DataFrame:
    """The key columns, ``tokens``, and a row for each window: position ``at`` and hash ``template``."""
    out = texts.select(*keys, tokens()).withColumn("template", F.expr(TEMPLATE))
    out = out.withColumn("literals", F.expr("transform(template, x -> if(x between 1 and 3, 0, 1))"))
    step = 1
    while step < WINDOW:
        for name, both in (("template", "xxhash64(a, b)"), ("literals", "a + b")):
            later = f"slice({name}, {step + 1}, size({name}))"
            out = out.withColumn(name, F.expr(f"zip_with(slice({name}, 1, greatest(size({name}) - {step}, 0)), {later}, (a, b) -> {both})"))
        step *= 2
    # The outer form keeps Spark from filtering by the windows' number first, which would compute them twice.
    rows = out.select(*keys, "tokens", F.posexplode_outer(F.arrays_zip("template", "literals")).alias("at", "window"))
    # Chosen row by row: inside a lambda over the array, Spark would compute all literals anew for every window.
    literal = F.xxhash64(F.slice("tokens", F.col("at") + 1, F.lit(WINDOW)))
    return rows.select(*keys, "tokens", "at", F.when(F.col("window.literals") < LITERALS, literal).otherwise(F.col("window.template")).alias("template"))


def short_leaks(docs: DataFrame, cases: DataFrame) -> DataFrame | None:
    """Items with fewer words than a window, where documents repeat all their words; None if there are no such items."""
    items = cases.select("item_id", tokens()).where(F.size("tokens").between(SHORTEST_ITEM, WINDOW - 1))
    items = items.select("item_id", F.size("tokens").alias("item_words"), F.xxhash64("tokens").alias("run")).distinct()
    sizes = sorted(r[0] for r in items.select("item_words").distinct().collect())
    if not sizes:
        return None
    runs = [f"transform(slice(tokens, 1, greatest(size(tokens) - {n - 1}, 0)), (x, i) -> struct(i as at, {n} as item_words, xxhash64(slice(tokens, i + 1, {n})) as run))" for n in sizes]
    found = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), tokens()).select("doc_id", "text_key", F.explode(F.expr(f"concat({', '.join(runs)})")).alias("r"))
    found = found.select("doc_id", "text_key", "r.*").join(bounded_broadcast(items), ["item_words", "run"])
    return found.groupBy("doc_id", "text_key", "item_id", "item_words").agg(F.min("at").alias("at")).select(
        "doc_id", "text_key", "item_id", "at", F.col("item_words").cast("long").alias("n_words"), "item_words", F.lit(0).alias("n_changed")
    )


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, text_key, item_id, at, n_words, item_words, n_changed): items that documents repeat.

    ``at`` is the number of the item's first word in the document, by letters
    and digits only, or of where it would be; ``n_changed`` is the number of
    values that differ from the item's. A document must repeat 13 words of an
    item, or all of a shorter one, whatever its punctuation. Items under
    8 words match only with all their words unchanged, and those under 4 match
    nothing. Items also match in lower case. Null and empty texts match nothing; repeated rows
    are reported once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    cases = benchmark.select("item_id", F.explode(F.array("text", F.lower("text"))).alias("text")).distinct()
    slot = f"x < 'a' or (x >= 'À' and x < 'ß') or x in ({', '.join(repr(u) for u in UNITS)})"
    part = F.slice("tokens", F.col("at") + 1, F.lit(WINDOW))
    items = (
        windows(cases, "item_id").withColumn("item_part", part).where("template is not null")
        .select("item_id", F.size("tokens").alias("item_words"), F.col("at").alias("item_at"), "template", "item_part").distinct().checkpoint()
    )
    found = (
        windows(docs.withColumn("_text_key", F.xxhash64("doc_id", "text")), "doc_id", "_text_key")
        .join(bounded_broadcast(items), "template")
        .select("doc_id", F.col("_text_key").alias("text_key"), "item_id", "item_words", "item_at", (F.col("at") - F.col("item_at")).alias("at"),
                part.alias("part"), "item_part")
        .withColumn("slots", F.expr(f"filter(zip_with(item_part, part, (x, y) -> struct(x as item, y as doc)), p -> exists(array(p.item), x -> {slot}))"))
        .withColumn("slots", F.filter("slots", lambda p: F.lower(p["item"]) != F.lower(p["doc"])))
    )
    places = found.groupBy("doc_id", "text_key", "item_id", "item_words", "at").agg(
        F.count_distinct("item_at").alias("n_windows"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
        F.sort_array(F.collect_set(F.when(F.size("slots") == 0, F.col("item_at")))).alias("copied"),
    )
    needed = F.least(F.lit(LEAST_WORDS), "item_words") - WINDOW + 1
    in_a_row = F.transform("copied", lambda x, i: F.coalesce(F.get("copied", i + needed - 1) == x + needed - 1, F.lit(False)))
    same = (F.size(F.array_distinct(F.col("slots.item"))) == F.size("slots")) | F.exists(in_a_row, lambda x: x)
    enough = F.col("n_windows") >= needed
    changed = F.size("slots")
    best = F.max_by(F.struct("at", (F.col("n_windows") + WINDOW - 1).alias("n_words"), "item_words", changed.alias("n_changed")), F.struct("n_windows", -F.col("at")))
    long = places.where(same & enough).groupBy("doc_id", "text_key", "item_id").agg(best.alias("best")).select("doc_id", "text_key", "item_id", "best.*")
    short = short_leaks(docs, cases)
    return long if short is None else long.unionByName(short)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item. Null and empty texts and repeated rows stay."""
    key = unused(docs, "text_key")
    leaking = leaks(docs.select("doc_id", "text"), benchmark).select(F.col("text_key").alias(key)).distinct()
    return docs.withColumn(key, F.xxhash64("doc_id", "text")).join(leaking, key, "left_anti").select(docs.columns)
