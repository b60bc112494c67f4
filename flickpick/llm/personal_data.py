"""Personal data in texts: patterns for known kinds, and contexts that reveal others.

Addresses, numbers, keys and the like have a form of their own. Identifiers without one, such
as account names, are found by bootstrapping: the words before known entities become contexts,
and contexts and the identifier-like words behind them form a graph. A context that is mostly
followed by sure entities makes all identifiers behind it sure. These speak for further
contexts in turn, until a round finds nothing new. What was found is marked wherever it stands.

Everything is Spark SQL expressions and joins of tables, none of which is held in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flickpick.llm.tables import stored

#: Each kind's pattern. Repetition never gives back what it took, and no match begins inside a
#: run that has just failed, so time and stack stay in proportion to the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A word of 6 to 40 characters with at least three digits.
IDENTIFIER = r"(?<![^\s])(?=(?:[^\s0-9]*+[0-9]){3})[^\s]{6,40}+(?![^\s])"
#: At least 32 letters and digits in one run, with a letter and six digits: keys, tokens and digests.
SECRET = r"(?<![A-Za-z0-9])(?=[0-9]*+[A-Za-z])(?=(?:[A-Za-z]*+[0-9]){6})[A-Za-z0-9]{32,}+"
KINDS = ("email", "ip", "card", "phone", "identifier", "secret")
PERSONAL = 4  # kinds of people's data with a form of their own

MIN_CONFIDENCE = 0.6
MIN_ENTITIES = 3
CHUNK = 256


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """docs with a column spans: array of (start, end, kind), by start, then kind.

    Places count characters from 0, end exclusive; kind is a place in KINDS. Null and empty
    texts have no spans. A revealed identifier never touches a span with a form of its own.
    Patterns run once over each text, and equal texts share what was found in them. Existing
    columns spans, _text and _seed are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    key = {"_text": F.xxhash64(text), "_seed": F.xxhash64(F.lit(1), text)}  # two hashes, so that no two texts are mixed up
    found = _entities(docs.withColumns(key).select(*key, text.alias("text")), F.col("text"))
    found = stored(found.select(*key, "_known", "_other"), "matches")  # read back, so that no pattern runs again for each word
    found = stored(found.withColumn("_other", F.filter("_other", lambda s: _apart(s, F.col("_known")))), "entities")
    place = lambda s: F.struct(s["start"], s["end"], s["kind"])
    texts = found.dropDuplicates([*key])
    others = texts.select(*key, F.explode("_other").alias("s")).withColumn("entity", F.xxhash64("s.value"))
    revealed = others.join(revealed_identifiers(found, docs.select(text.alias("text"))), "entity", "left_semi").groupBy(*key).agg(
        F.collect_list(place(F.col("s"))).alias("_revealed"))
    spans = texts.join(revealed, [*key], "left").select(*key, F.array_sort(
        F.concat(F.transform("_known", place), F.coalesce("_revealed", F.array().cast(revealed.schema["_revealed"].dataType))),
        lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"])).alias("spans"))
    return docs.drop("spans").withColumns(key).join(stored(spans, "spans").hint("shuffle_hash"), [*key], "left").drop(*key)


def _entities(docs: DataFrame, text: Column) -> DataFrame:
    """docs with _known, the entities with a form of their own, and _other, identifier-like words.

    Both are arrays of (start, end, kind, value, before), before being the word before. Each
    step is a column of its own, so that every pattern runs once over a text.
    """
    patterns = (EMAIL, ADDRESS, CARD, PHONE, IDENTIFIER, SECRET)
    kinds = range(len(patterns))
    out = docs.withColumn("_matches", F.array(*[F.regexp_extract_all(text, F.lit(p), F.lit(0)) for p in patterns]))
    match = [F.get("_matches", F.lit(k)) for k in kinds]
    out = out.withColumn("_gaps", F.array(*[F.when(F.size(m) > 0, F.split(text, p, -1)).otherwise(F.array().cast("array<string>"))
                                            for m, p in zip(match, patterns)]))
    gap = [F.get("_gaps", F.lit(k)) for k in kinds]
    out = out.withColumn("_ends", F.array(*[_sums(F.zip_with(g, m, lambda x, y: F.length(x) + F.coalesce(F.length(y), F.lit(0))))
                                            for g, m in zip(gap, match)]))

    def spans(k: int) -> Column:
        pairs = F.zip_with(match[k], gap[k], lambda m, g: F.struct(m.alias("value"), F.right(g, F.lit(60)).alias("gap")))
        return F.filter(F.zip_with(pairs, F.get("_ends", F.lit(k)), lambda x, end: F.struct(
            (end - F.length(x["value"])).alias("start"), end.alias("end"), F.lit(k).alias("kind"), x["value"].alias("value"),
            F.lower(F.regexp_extract(x["gap"], r"([^\s]+)\s+[\"'(]?$", 1)).alias("before"))), lambda s: s["value"].isNotNull())

    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    byte = lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.right(p, F.lit(3)).cast("int") <= 255)
    return out.withColumns({
        "_known": F.concat(spans(0), F.filter(spans(1), lambda s: F.forall(F.split(s["value"], r"\."), byte)),
                           F.filter(spans(2), lambda s: _luhn(digits(s))),
                           F.filter(spans(3), lambda s: F.length(digits(s)).between(10, 15)), spans(5)),
        "_other": spans(4)}).drop("_matches", "_gaps", "_ends")


def _sums(lengths: Column) -> Column:
    """Running totals, by chunks, as appending to one long array takes quadratic time."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, x: a + x)
    running = lambda part, start: F.slice(F.aggregate(
        part, F.array(start), lambda a, x: F.array_append(a, F.element_at(a, -1) + x)), 2, CHUNK)
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / CHUNK).cast("int")),
                         lambda i: F.slice(lengths, i * CHUNK + 1, CHUNK))
    return F.flatten(F.transform(chunks, lambda part, i: running(part, total(F.slice(lengths, 1, i * CHUNK)))))


def revealed_identifiers(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Hashes (entity) of the identifiers that contexts reveal. found: (_known, _other) of each of texts (text).

    A context reveals what follows it once MIN_CONFIDENCE of all its occurrences stand before
    sure entities, MIN_ENTITIES different ones at least.
    """
    links = lambda spans, known: F.transform(spans, lambda s: F.struct(s["before"].alias("before"), s["value"].alias("value"), F.lit(known).alias("known")))
    span = F.explode(F.concat(links("_known", True), links("_other", False)))
    edges = found.select(span.alias("s")).where("s.before <> ''").groupBy(
        F.xxhash64("s.before").alias("context"), F.xxhash64("s.value").alias("entity"), "s.known").agg(F.count("*").alias("n"))
    words = texts.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).groupBy(F.xxhash64("word").alias("context")).agg(F.count("*").alias("seen"))
    graph = stored(edges.join(words, "context"), "contexts")
    revealed, before = graph.where("false").select("entity"), 0
    while True:
        sure = graph.join(revealed.withColumn("revealed", F.lit(True)), "entity", "left").withColumn("sure", F.col("known") | F.col("revealed").isNotNull())
        contexts = sure.where("sure").groupBy("context").agg(F.count_distinct("entity").alias("entities"), (F.sum("n") / F.first("seen")).alias("confidence")).where(
            (F.col("entities") >= MIN_ENTITIES) & (F.col("confidence") >= MIN_CONFIDENCE))
        revealed = stored(graph.where("not known").join(contexts, "context", "left_semi").select("entity").distinct(), "revealed")
        now = revealed.count()
        if now == before:
            return revealed
        before = now


def _luhn(digits: Column) -> Column:
    turned = F.split(F.reverse(digits), "")
    value = F.transform(turned, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(value, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _apart(span: Column, others: Column) -> Column:
    return ~F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def redacted(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """docs with every span of personal data replaced by its kind, such as <email>.

    Spans that overlap leave one mark. Null texts stay null.
    """
    text = F.col(text_column)
    found = find_personal_data(docs, text_column)
    return found.withColumn(text_column, F.when(F.size("spans") > 0, _masked(text, F.col("spans"))).otherwise(text)).select(docs.columns)


def _masked(text: Column, spans: Column) -> Column:
    """text with its spans, in order, replaced by their kinds.

    Finding a place in a text takes time in proportion to what stands before it, so each CHUNK
    of spans works on its own piece of the text: from where the spans before it end to where its own do.
    """
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    reach = lambda many: F.coalesce(F.array_max(F.transform(F.slice(spans, F.lit(1), many), lambda s: s["end"])), F.lit(0))
    cuts = F.transform(F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / CHUNK).cast("int")), lambda i: F.struct(
        reach(i * CHUNK).alias("start"),
        F.when((i + 1) * CHUNK >= F.size(spans), F.length(text)).otherwise(reach((i + 1) * CHUNK)).alias("end"),
        F.slice(spans, i * CHUNK + 1, F.lit(CHUNK)).alias("spans")))
    pieces = F.transform(cuts, lambda c: F.struct(
        c["start"].alias("start"), c["spans"].alias("spans"), F.substring(text, c["start"] + 1, c["end"] - c["start"]).alias("text")))

    def mask(piece: Column) -> Column:
        begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
        step = lambda a, s: F.struct(
            F.when(s["start"] - piece["start"] < a["at"], a["out"]).otherwise(F.concat(
                a["out"], F.substring(piece["text"], a["at"] + 1, s["start"] - piece["start"] - a["at"]), F.get(names, s["kind"]))).alias("out"),
            F.greatest(a["at"], s["end"] - piece["start"]).alias("at"))
        return F.aggregate(piece["spans"], begin, step,
                           lambda a: F.concat(a["out"], F.substring(piece["text"], a["at"] + 1, F.length(piece["text"]))))

    return F.array_join(F.transform(pieces, mask), "")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of people's data by kind, all spans, and the SHA-256 of those counted, for every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return found.select("doc_id", *map(count, range(PERSONAL)), F.sha2(listed(F.filter("spans", lambda s: s["kind"] < PERSONAL)), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
