"""Licence notices in documents, found by comparing passages with templates.

Texts and templates are normalised to lower-case letters and digits and compared by the
Dice coefficient of their word bigrams. A passage may begin and end anywhere, within a
line or over many. The best passages begin and end with runs of bigrams that
the template holds too, so only those are compared, and only for templates of
which the document holds enough bigrams to reach the coefficient.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.license_texts import TEMPLATES
from lendlake.sources.tables import table_path


def _words(text):
    return F.split(F.btrim(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]+", " ")), " ")


def _template_bigrams(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _with(value, body):
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def _when_any(column: str, value):
    return F.when(F.size(column) > 0, value)


def scan_licenses(docs: DataFrame, templates=TEMPLATES, least: float = 0.8) -> DataFrame:
    """(doc_id, license, dice, line, n_notices, licenses), one row per row of ``docs``.

    A notice is a passage whose coefficient with a template is at least ``least``. A
    passage shorter than the template counts as long as it, as far as its lines have
    words. Where notices overlap, the one that shares most bigrams with its template stands.
    ``license`` is that of the notice with the highest coefficient; ties go to the earlier
    line, then to the identifier. ``line`` counts from 0 and is where the notice begins;
    ``n_notices`` counts all, and ``licenses`` lists each licence found with its best notice,
    in the same order. Documents without one, null texts among them, have nulls, 0 and an
    empty list. Other columns are ignored.
    """
    listed = [(name, all_) for name, text in templates if (all_ := _template_bigrams(text))]
    distinct = [list(dict.fromkeys(all_)) for _, all_ in listed]
    need = [math.ceil(len(t) * least / (2 - least) - 1e-9) for t in distinct]
    longest = [int(len(t) * (2 - least) / least + 1e-9) + len(all_) - len(t) for t, (_, all_) in zip(distinct, listed)]
    # A document with enough bigrams of a template has one of any len - need + 1 of them; long ones are rare in prose.
    rare = {b for t, n in zip(distinct, need) for b in sorted(t, key=len, reverse=True)[:len(t) - n + 1]}
    names, needs, limits = F.lit([name for name, _ in listed]), F.lit(need), F.lit(longest)
    held = F.array(*(F.split(F.lit("|".join(t)), "\\|") for t in distinct))

    def passages(t):
        own = F.get(held, t)

        def compared(start, end):
            part = F.slice("bigrams", start + 1, end - start + 1)
            return F.struct(start.alias("start"), end.alias("end"), F.size(F.array_intersect(part, own)).alias("shared"),
                            F.size(F.array_distinct(part)).alias("size"))

        def measured(p):
            first, last = F.get("line_of", p["start"]), F.get("line_of", p["end"] + 1)
            begin = F.array_position("line_of", first).cast("int")
            words = F.aggregate(F.slice("line_words", first + 1, last - first + 1), F.lit(0), lambda a, b: a + b)
            around = F.size(F.array_distinct(F.slice("bigrams", begin, words - 1)))
            size = F.when(p["size"] >= F.size(own), p["size"]).otherwise(F.greatest(p["size"], F.least(F.size(own), around)))
            return F.struct((-p["shared"]).alias("rank"), (-2 * p["shared"] / (size + F.size(own))).alias("minus_dice"),
                            p["start"].alias("start"), F.get(names, t).alias("license"), p["end"].alias("end"), first.alias("line"))

        def between(at):
            numbered = F.transform(at, lambda p, k: F.struct(p.alias("p"), k.alias("k")))
            starts = F.filter(numbered, lambda r: (r["k"] == 0) | (F.get(at, r["k"] - 1) != r["p"] - 1))
            ends = F.filter(numbered, lambda r: (r["k"] == F.size(at) - 1) | (F.get(at, r["k"] + 1) != r["p"] + 1))
            return _with(ends, lambda ends: F.flatten(F.transform(starts, lambda start, run: F.transform(
                F.filter(F.slice(ends, run + 1, F.get(limits, t) + 1), lambda end, j: (end["k"] - start["k"] + 1 >= F.get(needs, t))
                         & ((j == 0) | (end["p"] - start["p"] < F.get(limits, t)))),
                lambda end: compared(start["p"], end["p"])))))

        pairs = _with(F.filter("at", lambda i: F.array_contains(own, F.get("bigrams", i))), between)
        close = F.filter(pairs, lambda p: 2 * p["shared"] / (p["size"] + F.size(own)) >= least)
        return F.filter(F.transform(close, measured), lambda p: -p["minus_dice"] >= least)

    def apart(kept, p):
        return F.when(F.exists(kept, lambda k: (k["start"] <= p["end"]) & (p["start"] <= k["end"])), kept).otherwise(
            F.concat(kept, F.array(p)))

    bigrams = F.transform(F.sequence(F.lit(1), F.size("words") - 1),
                          lambda i: F.concat_ws(" ", F.get("words", i - 1), F.get("words", i)))
    known = sorted({b for t in distinct for b in t})
    at = F.filter(F.sequence(F.lit(0), F.size("bigrams") - 1), lambda i: F.get("bigrams", i).isin(known))
    near = F.filter(F.sequence(F.lit(0), F.lit(len(listed) - 1)),
                    lambda t: (F.size("met") >= F.get(needs, t))
                    & (F.size(F.array_intersect(F.get(held, t), "met")) >= F.get(needs, t)))
    line_words = F.transform(F.split("text", "\n"), lambda line: F.size(F.filter(_words(line), lambda w: w != "")))
    found = (docs.select("doc_id", "text", _words(F.col("text")).alias("words"))
             .select("doc_id", "text", F.when(F.size("words") > 1, bigrams).alias("bigrams"))
             .withColumn("at", F.when(F.exists("bigrams", lambda b: b.isin(sorted(rare))), at))
             .withColumn("met", _when_any("at", F.array_distinct(F.transform("at", lambda i: F.get("bigrams", i)))))
             .withColumn("near", _when_any("met", near))
             .withColumn("line_words", _when_any("near", line_words))
             .withColumn("line_of", _when_any("line_words", F.flatten(F.transform("line_words", lambda n, i: F.array_repeat(i, n)))))
             .withColumn("passages", _when_any("line_of", F.array_sort(F.flatten(F.transform("near", passages)))))
             .withColumn("notices", _when_any("passages", F.aggregate("passages", F.slice("passages", 1, 0), apart))))
    ranked = F.array_sort(F.transform("notices", lambda p: F.struct(p["minus_dice"].alias("d"), p["line"].alias("line"),
                                                                    p["license"].alias("license"))))
    first = F.filter("ranked", lambda p, k: ~F.exists(F.slice("ranked", 1, k), lambda q: q["license"] == p["license"]))
    licenses = F.transform(first, lambda p: F.struct(p["license"].alias("license"), (-p["d"]).alias("dice"), p["line"].alias("line")))
    return (found.select("doc_id", ranked.alias("ranked"), F.greatest(F.size("notices"), F.lit(0)).cast("long").alias("n_notices"))
            .select("doc_id", "n_notices", F.coalesce(licenses, F.array()).alias("licenses"))
            .select("doc_id", *(F.get("licenses", 0)[c].alias(c) for c in ("license", "dice", "line")), "n_notices", "licenses"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notice of each document of the whole table, if it has one."""
    return scan_licenses(spark.read.parquet(table_path(folder, "documents")))
