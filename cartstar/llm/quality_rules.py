"""Quality rules: plain text statistics and the divergence from a language's usual distributions.

A document is described by how its characters fall into classes and how its
words fall on a language's commonest words. Both histograms are compared, by
Jensen-Shannon distance, with those of all documents of a language; a text far
from every language is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartstar.llm.corpus import SPACES, WORDS, stored, whole_text

#: Each language is described by so many of its commonest words; a common word occurs so often at least.
COMMON_WORDS = 8
MIN_OCCURRENCES = 10
SYMBOLS = r"#*$%&|<>"

#: Furthest a kept document may be from the nearest language in either histogram, from 0 to 1.
MAX_DISTANCE = 0.25
#: A histogram says little about a very short text: characters and words needed to judge by it.
MIN_CHARS = 200
MIN_WORDS = 50
#: Words a language needs over all documents to serve as a reference.
MIN_REFERENCE_WORDS = 1000


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body`` as often as needed."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Words that lie in a window of ``width`` words found twice or more in the array.

    Windows are hashed and sorted with their places, so equal windows are neighbours.
    """
    def flagged(windows: Column) -> Column:
        twice = F.filter(windows, lambda x, i: (F.get(windows, i - 1)["hash"] == x["hash"])
                         | (F.get(windows, i + 1)["hash"] == x["hash"]))
        covered = F.transform(twice, lambda x: F.sequence(x["place"], x["place"] + width - 1))
        return F.size(F.array_distinct(F.flatten(covered)))

    places = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)).otherwise(
        F.array().cast("array<int>"))
    windows = F.transform(places, lambda i: F.struct(
        F.xxhash64(*(F.get(words, i + k) for k in range(width))).alias("hash"), i.alias("place")))
    return _let(F.sort_array(windows), flagged)


def common_words(docs: DataFrame) -> list[str]:
    """The commonest words, of letters only, of every language over all its documents."""
    words = (docs.where("lang IS NOT NULL").select("lang", F.explode(F.split(whole_text(), SPACES)).alias("word"))
             .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
             .where((F.col("n") >= MIN_OCCURRENCES) & F.col("word").rlike(r"^[\p{L}\p{M}]+$")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    rows = words.withColumn("place", place).where(F.col("place") <= COMMON_WORDS).select("word").distinct().collect()
    return sorted(row["word"] for row in rows)


def text_statistics(docs: DataFrame, common_words: list[str]) -> DataFrame:
    """doc_id, lang, the counts the rules use, and the two histograms of every document."""
    text = whole_text()
    common = F.array(*map(F.lit, common_words)).cast("array<string>")

    def of_words(words: Column) -> Column:
        hits = F.filter(words, lambda word: word.isin(common_words))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"),
            _let(hits, lambda found: F.transform(
                common, lambda word: F.size(found) - F.size(F.array_remove(found, word)))).alias("common"))

    worded = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORDS))
    # Small letters and spaces are most of a text; the other classes are counted in what is left.
    rest = F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", "")
    return (docs.select("doc_id", "lang", text.alias("text"))
            .select("doc_id", "lang", rest.alias("rest"),
                    _let(F.regexp_extract_all("text", F.lit(f"({WORDS})"), 1), of_words).alias("w"),
                    _let(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")
                    .alias("n_dup_lines"))
            .withColumns({
                "n_symbols": F.length(F.regexp_replace("rest", f"[^{SYMBOLS}]+", "")).cast("long"),
                "capitals": F.length(F.regexp_replace("rest", r"[^\p{Lu}]+", "")),
                "digits": F.length(F.regexp_replace("rest", r"[^\p{Nd}]+", "")),
                "marks": F.length(F.regexp_replace("rest", r"""[^.,;:?!'"()\-]+""", ""))})
            .select("doc_id", "lang", "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
                    F.array(F.col("w.word_chars") - F.length("rest"), "capitals", "digits", "marks",
                            F.length("rest") - F.col("capitals") - F.col("digits") - F.col("marks")).alias("classes"),
                    "w.common"))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.transform(counts, lambda n: F.coalesce(F.try_divide(n.cast("double"), total), F.lit(0.0)))


def js_distance(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two arrays of shares."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def language_references(statistics: DataFrame, n_common: int) -> dict[str, tuple[list[int], list[int]]]:
    """Both histograms summed over all documents of each language with enough words: one short row each."""
    n_classes = 5
    sums = [F.sum(F.get("classes", F.lit(i))).alias(f"c{i}") for i in range(n_classes)]
    sums += [F.sum(F.get("common", F.lit(i))).alias(f"w{i}") for i in range(n_common)]
    rows = (statistics.where("lang IS NOT NULL").groupBy("lang").agg(F.sum("n_words").alias("n_words"), *sums)
            .where(F.col("n_words") >= MIN_REFERENCE_WORDS).orderBy("lang").collect())
    found = {}
    for row in rows:
        common = [row[f"w{i}"] for i in range(n_common)]
        found[row["lang"]] = [row[f"c{i}"] for i in range(n_classes)], [row["n_words"] - sum(common), *common]
    return found


def judge(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    Takes doc_id, text and lang. Returns doc_id, n_words, word_chars (code
    points in words), n_symbols, n_dup_lines (lines with a word that equal an
    earlier one), n_repeat_words, base_failed, class_distance, word_distance
    and kept. ``base_failed``: under 50 words, or over half of the words in
    repeated windows of three. Others are dropped if they are too far from the
    nearest language. Every language with enough words over all documents has
    a reference. A distance is NULL where the text is too short to judge or its
    own language has no reference (as with a NULL lang), and then never drops a
    document. A wrong lang does not harm a document, since all references are
    tried. NULL texts count as empty.
    """
    words = common_words(docs)
    statistics = stored(text_statistics(docs, words), "text-statistics")
    references = language_references(statistics, len(words))

    def nearest(histogram: Column, which: int) -> Column:
        if not references:
            return F.lit(None).cast("double")
        shares = F.array(*(F.array(*(F.lit(n / max(1, sum(pair[which]))) for n in pair[which])) for pair in references.values()))
        distance = _let(_shares(histogram), lambda own: F.array_min(F.transform(shares, lambda usual: js_distance(own, usual))))
        return F.when(F.col("lang").isin(list(references)), distance)

    common = F.concat(F.array(F.col("n_words") - F.aggregate("common", F.lit(0), lambda a, b: a + b)), F.col("common"))
    repeats = 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    return (statistics
            .withColumn("class_distance", F.when(F.col("word_chars") >= MIN_CHARS, nearest(F.col("classes"), 0)))
            .withColumn("word_distance", F.when(F.col("n_words") >= MIN_WORDS, nearest(common, 1)))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeats)
            .withColumn("kept", ~F.col("base_failed")
                        & F.coalesce(F.col("class_distance") <= MAX_DISTANCE, F.lit(True))
                        & F.coalesce(F.col("word_distance") <= MAX_DISTANCE, F.lit(True)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "class_distance", "word_distance"))
