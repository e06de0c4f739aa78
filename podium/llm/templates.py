"""Drop recurring lines by the templates of a fixed-depth parse tree, in built-in functions.

The tree routes a line by its number of tokens and its first tokens, as many as each of
`DEPTHS`; runs of digits count as one field, unless a line has more numbers than words. In a leaf, a token is a constant of its
position if more than half of the leaf's lines have it there, counting a line once per
document, and any other is a variable field. So a template is the same in a small and a
large corpus, and the deeper leaves find it where others begin alike.

A line is of its leaf's template if most tokens after the leading ones are constants. With
fewer than `MIN_LATER_TOKENS` of them only the whole line counts, as different short
sentences often begin alike. A template or a whole line in `MIN_DOCUMENTS` documents or more
is boilerplate: it stays in the smallest document that has it and is dropped from all others.
A line of several templates goes with that of the fewest leading tokens.

A line with more numbers than words, or without a letter, is data or a ruler. It has no
template and recurs only as a whole, with the same numbers; with fewer than `MIN_TOKENS`
tokens and no letter it stays anyway. A null text has no lines; rows
without a doc_id stay as they are. Repeated rows of a doc_id are one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Leading tokens that lines of a leaf share.
DEPTHS = (3, 4, 5)
MIN_LATER_TOKENS = 3
MIN_TOKENS = 4
MIN_DOCUMENTS = 10
#: Least share of constant tokens, in percent, after the leading ones of a line that belongs to a template.
CONSTANT_PERCENT = 60


def _is_text(line: Column) -> Column:
    """Whether the line has letters, and at least as many tokens with letters as with digits."""
    return line.rlike(r"\p{L}") & (~line.rlike("[0-9]") | (F.regexp_count(line, F.lit(r"\p{L}[^ ]*")) >= F.regexp_count(line, F.lit("[0-9][^ ]*"))))


def parsed_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, leaf, tokens) of every line but short ones without a letter.

    Blanks are unified, and the digit runs of a line of text are one field.
    """
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", F.translate("text", "\t\r\f\u000b", "    ").alias("text"))
    texts = texts.select("doc_id", "text", F.regexp_replace("text", "[0-9]+", "0").alias("masked"))
    as_written = F.when(F.col("masked").contains("0"), F.split("text", "\n")).alias("as_written")
    # Split before the lines are taken apart, not once for each line.
    lines = texts.select("doc_id", as_written, "masked").select("doc_id", "as_written", F.posexplode(F.split("masked", "\n")).alias("line_no", "line"))
    tokens = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    lines = lines.withColumn("tokens", tokens).where((F.col("tokens") >= MIN_TOKENS) | F.col("line").rlike(r"\p{L}"))
    is_data = F.col("line").contains("0") & ~_is_text(F.col("line"))
    line = F.when(is_data, F.col("as_written")[F.col("line_no")]).otherwise(F.col("line"))
    lines = lines.select("doc_id", "line_no", line.alias("line"), "tokens")
    return lines.withColumn("leaf", F.xxhash64("tokens", F.substring_index("line", " ", DEPTHS[0])))


def _branches(lines: DataFrame) -> DataFrame:
    """The lines once for each depth of the tree: leaf and `marks`, a hash of each later token and its place."""
    branches = F.explode(F.array(*(F.struct(F.lit(d).alias("depth"), F.xxhash64(F.lit(d), "tokens", F.substring_index("line", " ", d)).alias("leaf")) for d in DEPTHS)))
    marks = F.transform(F.split("line", " "), lambda token, i: F.xxhash64(i, token))
    found = lines.where(_is_text(F.col("line"))).select("line_key", "tokens", "documents", marks.alias("marks"), branches.alias("branch")).select("line_key", "tokens", "documents", "marks", "branch.*")
    return found.where(F.col("tokens") >= F.col("depth") + MIN_LATER_TOKENS).withColumn("marks", F.slice("marks", F.col("depth") + 1, F.greatest(F.col("tokens") - F.col("depth"), F.lit(0))))


def recurring_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, constant_percent: int = CONSTANT_PERCENT) -> DataFrame:
    """(line_key, first_doc) of the distinct lines whose template recurs, keyed by their hash."""
    lines = parsed_lines(documents).withColumn("line_key", F.xxhash64("line"))
    leaves = lines.groupBy("leaf").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    leaves = leaves.where((F.col("n") >= min_documents) & (F.col("low") < F.col("high"))).select("leaf")
    holders = lines.join(leaves, "leaf").groupBy("line_key", "doc_id").agg(F.first("line").alias("line"), F.first("tokens").alias("tokens")).checkpoint()
    distinct = holders.groupBy("line_key").agg(F.first("line").alias("line"), F.first("tokens").alias("tokens"), F.count("*").alias("documents"), F.min("doc_id").alias("first_doc"))

    branches = _branches(distinct)
    sizes = branches.groupBy("leaf").agg(F.sum("documents").alias("size"), F.count("*").alias("kinds"))
    branches = branches.join(sizes.where((F.col("size") >= min_documents) & (F.col("kinds") > 1)).drop("kinds"), "leaf")
    marks = branches.select("leaf", "size", "documents", F.explode("marks").alias("mark")).groupBy("leaf", "size", "mark").agg(F.sum("documents").alias("n"))
    constants = marks.where(2 * F.col("n") > F.col("size")).groupBy("leaf").agg(F.collect_list("mark").alias("constants"))
    shared = F.size(F.array_intersect("marks", "constants"))
    alike = branches.join(constants, "leaf").where(100 * shared >= constant_percent * F.size("marks")).select("line_key", "depth", "leaf")
    held = holders.select("line_key", "doc_id").join(alike, "line_key").select("leaf", "doc_id").distinct().groupBy("leaf").agg(F.count("*").alias("n"))

    templates = alike.join(held.where(F.col("n") >= min_documents).select("leaf"), "leaf").select("line_key", "depth", "leaf")
    whole = distinct.where(F.col("documents") >= min_documents).select("line_key", (F.col("tokens") + max(DEPTHS)).alias("depth"), F.col("line_key").alias("leaf"))
    chosen = templates.union(whole).groupBy("line_key").agg(F.min_by("leaf", "depth").alias("template")).join(distinct.select("line_key", "first_doc"), "line_key").checkpoint()
    return chosen.drop("first_doc").join(chosen.groupBy("template").agg(F.min("first_doc").alias("first_doc")), "template").select("line_key", "first_doc")


def drop_recurring_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, constant_percent: int = CONSTANT_PERCENT) -> DataFrame:
    """The documents without recurring lines, plus `n_lines` and `n_dropped` (both long).

    Other columns are unchanged; an input column with one of the two names is replaced.
    """
    recurring = recurring_lines(documents, min_documents, constant_percent)
    found = parsed_lines(documents).select("doc_id", "line_no", F.xxhash64("line").alias("line_key")).join(recurring, "line_key").where("doc_id > first_doc")
    dropped = found.groupBy(F.col("doc_id").alias("dropped_from")).agg(F.collect_set("line_no").alias("dropped_lines"))
    columns = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    source = documents.select(*columns)
    joined = source.join(dropped, source["doc_id"] == dropped["dropped_from"], "left")
    lines = F.split(source["text"], "\n")
    kept = F.filter(lines, lambda line, i: ~F.array_contains(dropped["dropped_lines"], i))
    text = F.when(dropped["dropped_lines"].isNull(), source["text"]).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        *(text.alias(c) if c == "text" else source[c] for c in columns),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.greatest(F.coalesce(F.size(dropped["dropped_lines"]), F.lit(0)), F.lit(0)).cast("long").alias("n_dropped"),
    )
