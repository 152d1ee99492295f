"""Benchmark questions in training texts, re-parameterised ones included.

Numbers, names and units become typed placeholders, so a question asked again
with other values keeps its template. Windows of template words are joined by
hash. If the question has placeholders, the values behind them are compared too:
each value of the question has to stand for one value where the text asks it.
Windows of the plain words are matched as well, so a copy is found whatever its
capitals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlens.llm.tables import saved, without

NUMBER, UNIT, NAME = "§n", "§u", "§w"
UNITS = "km/h|km|cm|mm|m|kg|mg|g|lb|lbs|oz|ml|cl|l|miles?|feet|ft|inch(?:es)?|hours?|minutes?|seconds?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent"
#: Up to this many windows (16 bytes each) are sent to every task.
BROADCAST_WINDOWS = 2_000_000


def _plain(text: Column) -> Column:
    """The text with one token for each number and each unit, and one space for any white space."""
    text = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), "§_", "  "), "[\\s\\p{Z}]+", " ")
    text = F.regexp_replace(text, "(?<=\\p{N})[.,](?=\\p{N})", "_")
    return F.regexp_replace(text, f"(?i)(?<=\\p{{N}}) ?(?=(?:{UNITS})(?![\\p{{L}}\\p{{N}}]))", " ")


def _tokens(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}§_]+"), lambda w: w != "")


def _named(text: Column) -> Column:
    """:func:`_plain` with one token for each name, however many words it has."""
    return F.regexp_replace(_plain(text), " (?=\\p{Lu})(?<=[\\p{Ll}\\p{N},;] \\p{Lu}\\p{L}{0,40} )", "_")


def template(text: Column) -> Column:
    """The text's words in lower case, with placeholders for numbers, units and names.

    A name is one or more capitalised words that do not begin a sentence.
    """
    text = F.regexp_replace(_named(text), f"(?i)(?<=\\p{{N}} )(?:{UNITS})(?![\\p{{L}}\\p{{N}}])", UNIT)
    text = F.regexp_replace(text, "(?<=[\\p{Ll}\\p{N},;] )\\p{Lu}\\p{L}*(?:_\\p{Lu}\\p{L}*)*", NAME)
    return _tokens(F.regexp_replace(text, "[\\p{N}_]*\\p{N}", NUMBER))


def _windows(words: Column, size: int, value) -> Column:
    """``value`` of the position of each window; a shorter text is one window, an empty one none."""
    last = F.greatest(F.size(words) - size, F.lit(0))
    return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(0), last), value))


def _hashes(words: Column, sizes: list[int], placed: bool = False) -> Column:
    """The hash of every window of each size; if ``placed``, as ``window`` with its position ``at``."""

    def cut(size: int):
        window = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)])
        return (lambda i: F.struct(i.alias("at"), window(i).alias("window"))) if placed else window

    windows = [_windows(words, size, cut(size)) for size in sizes]
    return windows[0] if len(sizes) == 1 else F.flatten(F.array_compact(F.array(*windows)))


def _signs(words: Column) -> Column:
    """One character per word, by hash, so that Spark's edit distance of texts counts words."""
    code = lambda w: F.hex(F.pmod(F.xxhash64(w), F.lit(0x7000)) + 0x1000)
    return F.decode(F.unhex(F.array_join(F.transform(words, code), "")), "UTF-16BE")


def _similarity(words: Column, asked: Column, placed: Column, wanted: Column, edits: Column) -> Column:
    """How much of a question a text has: the share of its different windows, or of its words where most stand.

    ``words`` and ``placed`` are the text's words and windows, ``asked`` and ``wanted`` those of the
    question. The second share counts words put in, left out or replaced, if ``edits`` holds.
    """
    windows = F.array_distinct(F.transform(wanted, lambda w: w["window"]))
    hits = F.filter(placed, lambda w: F.array_contains(windows, w["window"]))
    share = F.size(F.array_distinct(F.transform(hits, lambda w: w["window"]))) / F.size(windows)
    shifts = lambda hit: F.transform(F.filter(wanted, lambda w: w["window"] == hit["window"]), lambda w: hit["at"] - w["at"])
    text, question = _signs(words), _signs(asked)

    def aligned(shift: Column) -> Column:
        there = F.substring(text, F.greatest(shift, F.lit(0)) + 1, F.size(asked) + F.least(shift, F.lit(0)))
        return 1 - F.levenshtein(there, question) / F.size(asked)

    best = F.array_max(F.transform(F.array_distinct(F.flatten(F.transform(hits, shifts))), aligned))
    return F.greatest(share, F.when(edits & (share < 1), best), F.lit(0.0))


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    words: int = 5,
    share: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: ``similarity`` and ``slots``.

    ``similarity`` is the part of the item that the document has: of its different windows of
    ``words`` words, or of its words in one place, where a changed word counts once. It is
    taken of the item's template or of its plain words, whichever is more. Pairs from
    ``share`` on are returned. If only the template is that similar, at
    least ``share`` of the item's different placeholder values, counted in ``slots``,
    must each stand for a single value: in the whole document, or in one place that has
    ``share`` of the item's windows, each shifted by up to ``words`` words.

    Documents are looked up by the windows that the fewest items share, so many of each
    item that no match with one changed word or ``share`` of all windows is missed; a phrase that
    opens thousands of items brings no candidates. Only items of fewer than
    2 x ``words`` words can lose all their windows to one changed word.

    An item with fewer words than a window is one window, found anywhere in a text; NULL
    and empty texts match nothing. Long texts are searched whole. Repeated ids count as
    one document or item; rows without an id match nothing. Other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("body")).where("item IS NOT NULL")
    items = items.withColumns({"template": template(F.col("body")), "plain": _tokens(_plain(F.col("body")))})
    items = saved(items.withColumn("slotted", F.exists("template", lambda w: w.startswith("§"))), "benchmark_items")
    short = items.select(F.explode(F.array(F.size("plain"), F.size("template"))).alias("n")).where(f"n > 0 AND n < {words}")
    sizes = [*sorted(r["n"] for r in short.distinct().collect()), words]

    cut = {"plain_windows": _hashes(F.col("plain"), [words], placed=True), "template_windows": F.when(F.col("slotted"), _hashes(F.col("template"), [words], placed=True))}
    items = items.withColumns(cut)
    every = items.select("item", F.lit(True).alias("exact"), F.inline("plain_windows"))
    every = every.union(items.select("item", F.lit(False), F.inline("template_windows"))).drop("at").distinct()
    users = every.groupBy("window").agg(F.count_distinct("item").alias("users"))
    of_item = Window.partitionBy("item", "exact")
    ranked = every.join(users, "window").withColumns(
        {"rank": F.row_number().over(of_item.orderBy("users", "window")), "total": F.count("*").over(of_item)}
    )
    enough = F.greatest(F.floor((1 - share) * F.col("total") + 1e-9), F.lit(words)) + 1
    rare = saved(ranked.where(F.col("rank") <= enough).select("window", "item").distinct(), "rare_benchmark_windows")
    if rare.count() <= BROADCAST_WINDOWS:
        rare = F.broadcast(rare)

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("body")).where("doc IS NOT NULL")
    found = texts.select("doc", _tokens(_plain(F.col("body"))).alias("plain"), "body")
    windows = _hashes(F.col("plain"), sizes)
    if not items.where("slotted").isEmpty():
        # Only items with placeholders can be found by a template.
        found = found.withColumn("template", template(F.col("body")))
        both = F.concat(windows, _hashes(F.col("template"), sizes))
        windows = F.when(F.col("template") == F.col("plain"), windows).otherwise(both)
    likely = found.select("doc", F.explode(windows).alias("window")).join(rare, "window").select("doc", "item").distinct()
    likely = saved(likely, "benchmark_candidates")

    asked = items.select("item", "slotted", F.col("plain").alias("asked_plain"), F.col("template").alias("asked_template"), "plain_windows", "template_windows")
    pairs = texts.join(likely, "doc").select("doc", "item", template(F.col("body")).alias("template"), _tokens(_plain(F.col("body"))).alias("plain")).join(asked, "item")
    like = lambda of, edits: _similarity(F.col(of), F.col(f"asked_{of}"), _hashes(F.col(of), sizes, placed=True), F.col(f"{of}_windows"), edits)
    pairs = pairs.select("doc", "item", "slotted", like("plain", ~F.col("slotted")).alias("plain"), F.when(F.col("slotted"), like("template", F.lit(True))).alias("template"))
    found = pairs.select("doc", "item", F.greatest("plain", "template").alias("similarity"), (F.col("plain") >= share).alias("exact"), "slotted")
    found = found.where(F.col("similarity") >= share).groupBy("doc", "item")
    found = saved(found.agg(F.max("similarity").alias("similarity"), F.max("exact").alias("exact"), F.max("slotted").alias("slotted")), "benchmark_matches")

    checked = found.where("slotted")
    slots = found.select("doc", "item").limit(0).withColumn("slots", F.lit(0))
    if not checked.isEmpty():
        slots = _slots(texts.join(checked.select("doc", "item"), "doc"), items.where("slotted"), words, share)
    found = found.join(slots, ["doc", "item"], "left").where("exact OR slots IS NOT NULL")
    return found.select(
        F.col("doc").alias(id_col), F.col("item").alias(item_col), "similarity", F.coalesce("slots", F.lit(0)).alias("slots")
    )


def _slots(pairs: DataFrame, items: DataFrame, words: int, share: float) -> DataFrame:
    """The pairs whose placeholder values fit together, with the number of the item's values in ``slots``."""

    def valued(df: DataFrame, *keys: str) -> DataFrame:
        df = df.select(*keys, template(F.col("body")).alias("template"), _tokens(_named(F.col("body"))).alias("named"))
        cut = lambda i: F.struct(
            i.alias("at"),
            F.xxhash64(F.slice("template", i + 1, words)).alias("window"),
            F.slice("template", i + 1, words).alias("kinds"),
            F.slice("named", i + 1, words).alias("values"),
        )
        windows = _windows(F.col("template"), words, cut)
        return df.select(*keys, F.size(windows).alias("total"), F.inline(windows))

    wanted = valued(items, "item").select("item", "window", "total", F.col("at").alias("item_at"), F.col("values").alias("asked"))
    both = valued(pairs, "doc", "item").drop("total").join(wanted, ["item", "window"])
    both = both.select("doc", "item", "total", "item_at", (F.col("at") - F.col("item_at")).alias("shift"), F.arrays_zip("kinds", "asked", "values").alias("cut"))

    places = both.withColumn("place", F.explode(F.sequence(F.col("shift") - words, F.col("shift") + words)))
    nearest = F.min_by("cut", F.struct(F.abs(F.col("shift") - F.col("place")), "shift"))
    places = places.groupBy("doc", "item", "total", "place", "item_at").agg(nearest.alias("cut"))
    places = places.groupBy("doc", "item", "total", "place").agg(F.count("*").alias("n"), F.collect_list("cut").alias("cuts"))
    places = places.where(F.col("n") >= share * F.col("total")).select("doc", "item", "place", F.explode("cuts").alias("cut"))
    whole = both.select("doc", "item", F.lit(None).cast("int").alias("place"), "cut")

    values = whole.union(places).select("doc", "item", "place", F.inline("cut")).where(F.col("kinds").startswith("§")).distinct()
    values = values.groupBy("doc", "item", "place", "kinds", "asked").agg(F.count("*").alias("n"))
    fitting = values.groupBy("doc", "item", "place").agg(F.count("*").alias("slots"), F.count_if(F.col("n") == 1).alias("single"))
    return fitting.where(F.col("single") >= share * F.col("slots")).groupBy("doc", "item").agg(F.max("slots").alias("slots"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, words: int = 5, share: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without those that hold a benchmark item, all columns unchanged."""
    found = contaminated(docs, benchmark, words, share, id_col, text_col)
    return without(docs, saved(found.select(id_col).distinct(), "contaminated_texts"), id_col)
