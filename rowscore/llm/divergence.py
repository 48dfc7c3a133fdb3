"""How far the word use of each source departs from its language's and from each other source's.

A vocabulary is fitted for every language and turns the words of its documents
into sparse count vectors, which are summed by source.  Neighbouring documents
are counted together, so that a common word is looked up once for many of them.
Shares of words are compared as whole billionths, so that results are exact.  A word that a source lacks has
the same share as any other it lacks; only words that both sources of a pair
have are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowscore.llm.storage import new_folder, stored
from rowscore.llm.texts import as_texts, binary_array, blocks, split_words
from rowscore.sources.tables import read_table

#: What becomes of each byte of a text: A-Z turn into small letters, all other ASCII characters but letters into spaces.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(128)]
#: Documents of a language that must hold a word for it to count.
MIN_DOCS = 10
#: Shares are whole numbers of this part.
PARTS = 1_000_000_000
# Bytes of text whose words are counted together.
TOGETHER_BYTES = 4 << 20
BAGS = "number int, source string, times int, words string"


def _named(column: str) -> Column:
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def plain_words(text: Column | str) -> Column:
    """The words of each text in small letters, with one or more spaces between them."""

    @F.arrow_udf("string")
    def plain(column: pa.Array) -> pa.Array:
        texts = as_texts(column)
        return binary_array(PLAIN[texts.data], np.diff(texts.bounds)).cast(pa.large_string()).cast(pa.string())

    return plain(text)


def _bags(group: np.ndarray, times: np.ndarray, word: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of each group that have the same number of times, as one text each: group, times and text."""
    order = np.lexsort((times, group))
    group, times, word = group[order], times[order], word[order]
    first = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(times, prepend=-1) != 0))
    texts = pa.ListArray.from_arrays(pa.array(np.append(first, len(group)), pa.int32()), words.take(pa.array(word)))
    return group[first], times[first], pc.binary_join(texts, " ")


def word_bags(min_docs: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns documents (number of the language, source, text) into texts without repeated words.

    Rows with ``times`` above 0 hold the words that some documents of one
    source have so many times in all.  Rows with ``times`` 0 hold a single
    document's words, less those that ``min_docs`` documents beside it have:
    these are known to be frequent enough.
    """

    def rows(sources: pa.Array, group: np.ndarray, times: np.ndarray, text: pa.Array) -> pa.RecordBatch:
        number, source = np.divmod(group, len(sources))
        return pa.record_batch([pa.array(number, pa.int32()), sources.take(pa.array(source)), pa.array(times, pa.int32()), text], ["number", "source", "times", "words"])

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, sources, done = batch["number"].to_numpy(), batch["source"].dictionary_encode(), 0
            for texts in blocks(batch["text"], TOGETHER_BYTES):
                here, done = slice(done, done + len(texts)), done + len(texts)
                number, source = numbers[here].astype(np.int64), sources.indices.to_numpy()[here]
                found = split_words(texts)
                if not len(found.codes):
                    continue
                words, size = found.distinct.cast(pa.large_string()).cast(pa.string()), len(found.distinct)
                doc = np.repeat(np.arange(len(texts)), np.diff(found.first))

                pairs, times = np.unique(doc * size + found.codes, return_counts=True)
                doc, word = np.divmod(pairs, size)
                # By language, word and source, so that one order serves both kinds of rows.
                key = (number[doc] * size + word) * len(sources.dictionary) + source[doc]
                order = np.argsort(key)
                key, doc, word, times = key[order], doc[order], word[order], times[order]

                first = np.flatnonzero(np.diff(key, prepend=-1))
                group = (number * len(sources.dictionary) + source)[doc[first]]
                yield rows(sources.dictionary, *_bags(group, np.add.reduceat(times, first), word[first], words))

                key //= len(sources.dictionary)
                few = np.ones(len(key), dtype=bool)
                few[min_docs:] = key[min_docs:] != key[:-min_docs]
                doc, none, text = _bags(doc[few], np.zeros(few.sum(), np.int64), word[few], words)
                yield rows(sources.dictionary, number[doc] * len(sources.dictionary) + source[doc], none, text)

    return bags


def word_counts(docs: DataFrame, min_docs: int = MIN_DOCS, text: str = "text", lang: str = "lang", source: str = "source") -> tuple[DataFrame, DataFrame]:
    """Occurrences of each kept word by language and source, and all groups with their number of words kept in the language.

    Returns (lang, source, term, n) for words that occur, and (lang, source,
    v).  Null texts, languages and sources read as empty.  The driver holds
    one language's kept words at a time while its vocabulary is fitted.
    """
    spark = docs.sparkSession
    groups = docs.select(_named(lang).alias("lang"), _named(source).alias("source")).distinct()
    langs = [r.lang for r in groups.select("lang").distinct().orderBy("lang").collect()]
    # Languages are numbered, as folder names can't tell all their names apart.
    number = F.array_position(F.array(*[F.lit(x) for x in langs]), _named(lang)).cast("int") if langs else F.lit(0)
    folder = new_folder(spark, "words-by-language")
    plain = docs.select(number.alias("number"), _named(source).alias("source"), plain_words(_named(text)).alias("text"))
    plain.mapInArrow(word_bags(max(min_docs, 1)), BAGS).write.partitionBy("number").parquet(folder)
    bags = spark.read.schema(BAGS).parquet(folder).withColumn("words", F.split("words", " "))

    found, sizes = [], []
    for n, name in enumerate(langs, 1):
        own = bags.where(F.col("number") == n)
        model = CountVectorizer(inputCol="words", outputCol="counts", minDF=min_docs, vocabSize=2**31 - 1).fit(own.where("times = 0"))
        path = new_folder(spark, "vocabulary")
        model.write().save(path)
        terms = spark.read.parquet(f"{path}/data").select(F.posexplode("vocabulary").alias("at", "term"))
        sizes.append((name, terms.count()))
        # A plain explode would first look for empty vectors, and make every vector twice.
        counts = model.transform(own.where("times > 0")).select("source", "times", F.explode_outer(F.unwrap_udt("counts")["indices"]).alias("at"))
        sums = counts.groupBy("source", "at").agg(F.sum("times").alias("n"))
        found.append(stored(sums.join(terms, "at").select(F.lit(name).alias("lang"), "source", "term", "n"), "word-counts"))
    # One row for each language.
    groups = groups.join(F.broadcast(spark.createDataFrame(sizes, "lang string, v long")), "lang")
    return reduce(DataFrame.union, found, spark.createDataFrame([], "lang string, source string, term string, n long")), groups


def _share(count: Column, total: Column, v: Column) -> Column:
    """The smoothed share of a word that occurs ``count`` times among ``total``, exact for numbers of any size."""
    whole = F.greatest(total.cast("decimal(19,0)") + 2 * v, F.lit(1))
    return 1 + F.call_function("div", (count.cast("decimal(19,0)") + 2) * F.lit(PARTS).cast("decimal(10,0)"), whole)


def _gap(p: Column, q: Column) -> Column:
    """How much two shares differ, a whole number of parts."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def divergences(docs: DataFrame, min_docs: int = MIN_DOCS, n_terms: int = 10, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Compare the word shares of every source with each other source of its language and with the language.

    Returns lang, source, part, item, value and rank: for part ``pair`` all
    other sources with their summed gaps, and for part ``term`` the up to
    ``n_terms`` words that the source overuses most.  A source without words
    takes part; a language without kept words gives values of 0.
    """
    counts, groups = word_counts(docs, min_docs, text, lang, source)
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    total = F.coalesce("total", F.lit(0))
    groups = stored(groups.join(totals, ["lang", "source"], "left").select("lang", "source", "v", total.alias("total"), _share(F.lit(0), total, F.col("v")).alias("rest")), "word-groups")
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "term", "n", "rest", _share(F.col("n"), F.col("total"), F.col("v")).alias("p"))
    # A word's sources side by side: as many as there are, never its documents.
    words = stored(shares.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("source", "p", "rest"))).alias("own")), "word-shares")

    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("v").alias("v"))
    usual = words.join(whole, "lang").select("lang", "term", _share(F.col("n"), F.col("total"), F.col("v")).alias("q"), F.explode("own").alias("a"))
    overused = usual.where("a.p > q").select("lang", "a.source", F.col("term").alias("item"), _gap(F.col("a.p"), F.col("q")).alias("value"))

    # A pair's value as if neither source had any word, then corrected for the words that one has, then for those both have.
    other = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("item_rest"))
    pairs = groups.join(other, "lang").where("source != item")
    none = pairs.select("lang", "source", "item", (F.col("v") * _gap(F.col("rest"), F.col("item_rest"))).alias("value"))
    alike = words.select("lang", F.explode("own").alias("a")).groupBy("lang", "a").agg(F.count("*").alias("n")).select("lang", "a.*", "n")
    one = alike.join(other, "lang").where("source != item").groupBy("lang", "source", "item").agg(
        F.sum(F.col("n") * (_gap(F.col("p"), F.col("item_rest")) - _gap(F.col("rest"), F.col("item_rest")))).alias("value"))
    a, b = F.col("a"), F.col("b")
    both = words.select("lang", "own", F.posexplode("own").alias("i", "a")).select("lang", "a", F.explode(F.slice("own", F.col("i") + 2, F.size("own"))).alias("b"))
    both = both.groupBy("lang", a["source"].alias("source"), b["source"].alias("item")).agg(
        F.sum(_gap(a["p"], b["p"]) - _gap(a["p"], b["rest"]) - _gap(a["rest"], b["p"]) + _gap(a["rest"], b["rest"])).alias("value"))
    turned = [x.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value") for x in (one, both)]
    gaps = none.union(one).union(turned[0]).union(both).union(turned[1]).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(gaps, "pair").union(_ranked(overused, "term").where(F.col("rank") <= n_terms))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Audit the word use of all sources of the document table."""
    return divergences(read_table(spark, root, "documents"))
