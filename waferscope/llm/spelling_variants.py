"""Words that differ from another word by one letter, and the common form that each of them may be a slip of.

Near words are found by walking tries level by level. Every word is cut into
gaps of three letters. Two words that are one edit apart agree outside the gap
that holds the edit, so each gap has a trie of its own: that of the words with
the same letters before and after it. A walk starts for every word and gap
with the state (word, position, node, edits) at the trie's root. At each level
the states are joined with the table of edges: an edge with the word's next
letter leads on, any other one costs the single edit allowed, as a replaced
letter or as one that only the other word has. States that reach the last
level with one edit are near words.

Since a trie spans one gap, five joins do for words of any length, and a node
has at most as many states as there are ways to fill a gap.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from waferscope.llm.tables import saved

#: Letters of a word in which one trie looks for the edit.
GAP = 3
#: Fills gaps up to one length, that of a full gap with one more letter.
_END = "\0"
_LEVELS = GAP + 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, ``word``) for each longest run of Latin letters of each text, with A to Z in lower case.

    Letters are A to Z, a to z and U+00C0 to U+00FF. A null text has none.
    """
    lowered = F.translate(text_col, _UPPER, _LOWER)
    return docs.select(F.col(id_col), F.explode(F.regexp_extract_all(lowered, F.lit("[a-z\\u00C0-\\u00FF]+"), F.lit(0))).alias("word"))


def _gaps(words: DataFrame, least: int) -> DataFrame:
    """Every word in each trie it belongs to: that of a gap of its own, or of a gap of a word one letter shorter."""
    length = F.length("word") - F.col("longer")
    after = F.greatest(F.lit(0), F.col("length") - F.col("start") - GAP)
    end = F.length("word") - after
    return (
        words.withColumn("longer", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("length", length).where(F.col("length") >= least)
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(GAP))))
        .select(
            "word", "n", "start", (F.col("longer") == 0).alias("own"),
            F.xxhash64("length", "start", F.substring("word", F.lit(1), F.col("start")), F.substring("word", end + 1, after)).alias("trie"),
            F.rpad(F.substring("word", F.col("start") + 1, end - F.col("start")), _LEVELS, _END).alias("letters"))
        .withColumn("words", F.count("*").over(Window.partitionBy("trie"))).where("words > 1").drop("words"))


def _node(path: Column) -> Column:
    return F.xxhash64("trie", path)


def near_words(words: DataFrame, least: int) -> DataFrame:
    """Pairs (``word``, its ``n``, ``near``) that differ by one inserted or replaced letter, each pair once.

    ``words`` holds distinct words of ``least`` letters or more with their number ``n``.
    """
    gaps = saved(_gaps(words, least), "gaps")
    states = gaps.where("own").select("word", "n", "start", "trie", "letters", F.lit(1).alias("position"), F.lit("").alias("path"), F.lit(0).alias("edits"))
    own = F.substring("letters", F.col("position"), F.lit(1))
    for level in range(_LEVELS):
        edges = gaps.select(_node(F.substring("letters", 1, level)).alias("node"), F.substring("letters", level + 1, 1).alias("letter")).distinct()
        same = F.col("letter") == own
        edit = (F.col("edits") == 0) & ~same & (F.col("letter") != _END)
        steps = F.array_compact(F.array(
            F.when(same, F.struct((F.col("position") + 1).alias("position"), F.col("edits").alias("edits"))),
            F.when(edit & (own != _END), F.struct((F.col("position") + 1).alias("position"), F.lit(1).alias("edits"))),
            F.when(edit, F.struct(F.col("position").alias("position"), F.lit(1).alias("edits")))))
        states = (
            states.withColumn("node", _node(F.col("path"))).join(edges, "node")
            .withColumn("step", F.explode(steps))
            .select("word", "n", "start", "trie", "letters", F.col("step.position").alias("position"),
                    F.concat("path", "letter").alias("path"), F.col("step.edits").alias("edits")))
    kept = F.length(F.rtrim(F.col("letters"), F.lit(_END)))
    near = F.concat(F.substring("word", F.lit(1), F.col("start")), F.rtrim(F.col("path"), F.lit(_END)), F.substring("word", F.col("start") + kept + 1, F.length("word")))
    longer = F.col("position") == _LEVELS
    return states.where("edits = 1").select("word", "n", near.alias("near"), longer.alias("longer")).where("longer or word < near").drop("longer").distinct()


def spelling_variants(runs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Count the words of the column ``word`` and name the common form that each may be a variant of.

    Words are near if they differ by exactly one inserted, deleted or replaced
    letter (code point). A word's form is its most frequent near word, the
    first in code-point order of equally frequent ones, if that occurs at
    least ``times`` times as often as the word itself.

    Returns for each distinct word with ``least_letters`` letters and
    ``least_count`` rows or more: ``word``, ``form`` (or null), ``root`` (where
    following the forms ends, the word itself without a form), ``n``,
    ``n_near`` (number of near words) and ``form_n`` (how often the form occurs, or null).
    Null words are ignored; an empty table gives an empty result. Other columns are not read.
    """
    counted = runs.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    words = saved(counted, "words")
    pairs = near_words(words, least_letters).join(words.toDF("near", "near_n"), "near")
    both = pairs.select(F.explode(F.array(
        F.struct("word", "near", F.col("near_n").alias("n")), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n")))).alias("pair")).select("pair.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("n"), F.col("near").alias("near"))).alias("best"))
    form_n = -F.col("best")["col1"]
    found = saved(
        words.join(best, "word", "left").withColumn("fits", form_n >= times * F.col("n"))
        .select("word", F.when(F.col("fits"), F.col("best")["near"]).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                F.when(F.col("fits"), form_n).alias("form_n")), "forms")
    forms = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow at every step from form to form, which bounds the chains; each join doubles what is followed.
    most = found.agg(F.max("form_n")).first()[0] or 0
    steps = math.log(max(most / least_count, 1), times) + 1 if times > 1 else words.count()
    for _ in range(math.ceil(math.log2(steps + 1))):
        forms = saved(forms.join(forms.toDF("root", "next"), "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(forms, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
