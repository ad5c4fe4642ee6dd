"""Line deduplication by templates, as log parsers mine them.

Each line goes down a tree of fixed depth: first by its number of tokens, then by each of its
leading tokens. Tokens with a digit are variable fields from the start. Within a leaf, the lines
that differ from a central one in few places form a cluster, and the places where they differ are
variable fields too. What is left is the cluster's template, such as ``Posted by <*> on <*> in the
travel section``. Lines whose template recurs across documents are dropped. Everything is done with
built-in functions.

The tree is a grouping key. A small leaf is shuffled as whole lines and taken apart in one task. A
crowded one is counted by partial aggregates, so it need not fit a task. The result is the same
either way, and does not depend on the order of the lines.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.llm.documents import (
    DOCUMENT_KEY,
    normalize_whitespace,
    key_columns,
    with_document_key,
    word_count,
)
from delaylake.llm.frames import get_shuffle_partitions, stepwise
from delaylake.operators.lookup import Lookup
from delaylake.tables.scratch import interim, snapshot_with_metrics, snapshot

FIELD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
_LINE = (*DOCUMENT_KEY, "line_no")
# A leaf is crowded if its different lines, or all their tokens, are more than this.
_SMALL_LEAF_LINES = 128
_SMALL_LEAF_TOKENS = 2**18


@dataclass(frozen=True)
class TemplateRules:
    """What makes a template, and when it recurs.

    A template recurs if ``min_documents`` different texts have it; copies of a document count once,
    however they are spaced, and so do not erase each other. The tree branches on ``leading_tokens``
    tokens. Beside the tokens with digits, a line may differ from its cluster's centre in
    ``max_field_percent`` of its tokens. A line of over ``long_line_tokens`` tokens is not shared by
    chance, and recurs from ``min_documents_long`` texts on.

    With ``spare_first``, the text with the smallest id keeps its lines, so that nothing vanishes
    from the corpus altogether. It does so only if it would otherwise lose more than
    ``spare_over_percent`` of its bytes. Its near copies keep the same lines and so stay near
    copies: the texts whose shingles of ``near_copy_width`` words are ``near_copy_percent`` alike.

    Every non-blank line is counted. A template with fields needs ``min_literal_percent`` of its
    tokens fixed, or ``enough_literals`` of them. Otherwise it says too little, as with a row of
    numbers, and its lines are compared as they are written.
    """

    min_documents: int = 5
    min_documents_long: int = 2
    long_line_tokens: int = 50
    leading_tokens: int = 2
    max_field_percent: int = 30
    min_literal_percent: int = 30
    enough_literals: int = 3
    spare_first: bool = False
    spare_over_percent: int = 0
    near_copy_width: int = 5
    near_copy_percent: int = 80


def dedup_lines(docs: DataFrame, rules: TemplateRules = TemplateRules()) -> DataFrame:
    """For each row: ``doc_id``, the cleaned ``text``, ``n_lines`` and ``dropped_lines`` (from 0).

    Lines end at ``\\n`` and tokens are words, compared exactly. Blank lines always stay, and a text
    that loses no line is unchanged; a null text stays null and has no lines. A text that loses all
    its lines is empty. Repeated rows count once and are cleaned alike. A null id comes last.
    """
    return _with_cleaned_text(docs, rules).select(
        "row.doc_id",
        F.col("cleaned").alias("text"),
        F.coalesce(F.array_size(_split_lines("row.text")), F.lit(0))
        .cast("long")
        .alias("n_lines"),
        F.coalesce("line_nos", F.array()).alias("dropped_lines"),
    )


def drop_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Every row with all its columns, and with ``text`` cleaned as by ``dedup_lines``."""
    cleaned = F.col("row").withField("text", F.col("cleaned")).alias("row")
    return _with_cleaned_text(docs, rules).select(cleaned).select("row.*")


def find_recurring_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Each ``template`` whose lines are dropped, and ``n_documents``, the texts that have it.

    A line that fits several clusters is listed under the largest.
    """
    with stepwise(docs.sparkSession):
        dropped = snapshot(_find_recurring_lines(docs, rules))
        examples = dropped.groupBy("line_key", "template_key").agg(_first_occurrence())
        examples = snapshot(examples)
        spelled = _attach_line_text(
            examples, _fetch_example_lines(docs, examples, rules)
        )
    token = F.when(F.min("token") == F.max("token"), F.min("token")).otherwise(FIELD)
    in_order = F.sort_array(F.collect_list(F.struct("at", "token")))["token"]
    return (
        spelled.select(
            "template_key", F.posexplode(_split_tokens("line")).alias("at", "token")
        )
        .groupBy("template_key", "at")
        .agg(token.alias("token"))
        .groupBy("template_key")
        .agg(F.array_join(in_order, " ").alias("template"))
        .join(_aggregate_template_documents(dropped), "template_key")
        .select("template", "n_documents")
    )


def _with_cleaned_text(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    def lines_to_drop() -> DataFrame:
        recurring = _find_recurring_lines(docs, rules)
        return (
            _exclude_first_occurrences(docs, snapshot(recurring), rules)
            if rules.spare_first
            else recurring
        )

    with stepwise(docs.sparkSession), interim(
        docs.sparkSession, lines_to_drop
    ) as dropped:
        marked = _group_lines_by_document(dropped).joined_to(
            with_document_key(docs), DOCUMENT_KEY, "left"
        )
    marked = marked.withColumn(
        "lines", F.when(F.isnotnull("line_nos"), _split_lines("row.text"))
    )
    staying = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "line_nos"
    )
    cleaned = F.array_join(
        F.transform(staying, lambda number: F.col("lines")[number]), "\n"
    )
    return marked.withColumn("cleaned", F.coalesce(cleaned, "row.text"))


def _find_recurring_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Each line that recurs by itself or in a cluster, with the ``template_key`` of the largest."""
    lines = _filter_frequent_leaves(docs, rules)
    different = snapshot(
        lines.groupBy("line_key", "leaf", "n_tokens")
        .agg(F.count_distinct("copy_key").alias("texts"), _first_occurrence())
        .withColumn("needed", _min_document_count(rules))
    )
    with interim(
        docs.sparkSession, lambda: _find_candidate_lines(docs, different, rules)
    ) as found:
        suspects = _attach_line_text(
            different.select("line_key", "texts", "needed"), found
        )
    clustered = _find_recurring_clusters(suspects, lines, rules)
    alone = different.filter("texts >= needed").select(
        "line_key", F.col("line_key").alias("centre"), F.lit(0).alias("size")
    )
    largest = F.max(F.struct("size", "centre"))["centre"].alias("template_key")
    templates = clustered.unionByName(alone).groupBy("line_key").agg(largest)
    return Lookup.store(templates).joined_to(lines.drop("leaf"), ["line_key"])


def _filter_frequent_leaves(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """The hashed lines of each leaf that has as many lines as a template needs texts."""
    with interim(
        docs.sparkSession, lambda: snapshot(_hash_lines(docs, rules))
    ) as stored:
        # Blank lines go only once stored: a filter pushed down would mask every line again.
        lines = stored.filter("n_tokens > 0")
        leaves = lines.groupBy(
            "leaf", _min_document_count(rules).alias("needed")
        ).count()
        busy = Lookup.store(leaves.filter("count >= needed").select("leaf"))
        return snapshot(busy.joined_to(lines, ["leaf"]))


def _hash_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Each masked line's hash ``line_key``, its ``n_tokens``, 0 if it is blank, and ``leaf``."""
    texts = docs.select(
        *key_columns(), "doc_id", F.xxhash64("text").alias("text_key"), "text"
    )
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    leading = F.substring_index("line", " ", rules.leading_tokens)
    return (
        texts.withColumn("text_bytes", F.octet_length("text").cast("long"))
        .withColumn("copy_key", _normalized_text_hash(F.col("text")))
        .select("*", F.posexplode(_split_lines("text")).alias("line_no", "line"))
        .withColumn("line_bytes", F.octet_length("line"))
        .withColumn("line", _mask_line(F.col("line"), rules))
        .withColumn("n_tokens", F.when(F.col("line") != "", n_spaces + 1).otherwise(0))
        .withColumns(
            {"line_key": F.xxhash64("line"), "leaf": F.xxhash64("n_tokens", leading)}
        )
        .drop("text", "line")
    )


def _find_candidate_lines(
    docs: DataFrame, different: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Each ``line`` that may be like another, found without counting every token.

    Only a leaf with several lines and enough texts can hold a recurring cluster, so no other is
    read again. A line with at most f fields is cut into f + 1 bands. Two lines that differ in no
    more than f places have one of them in common. Lines of ordinary prose share no band.
    """
    is_crowded = (F.count("*") > _SMALL_LEAF_LINES) | (
        F.sum("n_tokens") > _SMALL_LEAF_TOKENS
    )
    may_cluster = (F.count("*") > 1) & (F.sum("texts") >= F.min("needed"))
    leaves = Lookup.store(
        different.groupBy("leaf")
        .agg(is_crowded.alias("is_crowded"), may_cluster.alias("may_cluster"))
        .filter("may_cluster")
        .drop("may_cluster")
    )
    wanted = leaves.joined_to(different, ["leaf"])
    lines = snapshot(_fetch_example_lines(docs, wanted, rules, "leaf", "is_crowded"))

    rest = F.greatest(F.size("tokens") - rules.leading_tokens, F.lit(0)).cast("long")
    start, end = (
        F.floor(rest * (F.col("band_no") + step) / F.col("n_bands")) for step in (0, 1)
    )
    band = F.slice("tokens", rules.leading_tokens + start + 1, end - start)

    def bands(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("tokens", _split_tokens("line"))
            .withColumn("n_bands", _max_field_count(rules) + 1)
            .withColumn(
                "band_no", F.explode(F.sequence(F.lit(0), F.col("n_bands") - 1))
            )
            .select(
                "leaf", "line_key", F.xxhash64("leaf", "band_no", band).alias("band")
            )
        )

    small, crowded = (
        shared.select("leaf", "line_key").distinct()
        for shared in _shared(lines, bands, "band")
    )
    return Lookup.store(small.union(crowded).drop("leaf")).joined_to(
        lines, ["line_key"]
    )


def _shared(
    lines: DataFrame, cut: Callable[[DataFrame], DataFrame], part: str, **totals: Column
) -> tuple[DataFrame, DataFrame]:
    """Cut lines into parts, and keep those that different lines have, with ``totals`` over these.

    The rows of small leaves come first and apart from those of crowded ones: they are still
    partitioned by ``leaf``, so grouping them by leaf and line needs no shuffle either.
    """
    totals |= {"lowest": F.min("line_key"), "highest": F.max("line_key")}

    def shared(rows: DataFrame) -> DataFrame:
        return rows.filter("lowest != highest").drop("lowest", "highest")

    # The width is named because partitions merged by their size would grow tenfold when cut.
    small = lines.filter("NOT is_crowded").repartition(
        get_shuffle_partitions(lines.sparkSession), "leaf"
    )
    alike = Window.partitionBy(part, "leaf")
    small = cut(small).withColumns(
        {name: total.over(alike) for name, total in totals.items()}
    )
    crowded = cut(lines.filter("is_crowded"))
    counted = crowded.groupBy(part).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return shared(small), Lookup.store(shared(counted)).joined_to(crowded, [part])


def _fetch_example_lines(
    docs: DataFrame, different: DataFrame, rules: TemplateRules, *carried: str
) -> DataFrame:
    """The masked ``line`` that stands at each ``example``, once for each repeat of its row."""
    listed = F.collect_list(F.struct("line_no", *carried)).alias("wanted")
    size = F.sum(64 + 16 * (len(carried) + 2) * F.size("wanted").cast("long"))
    wanted, found = snapshot_with_metrics(
        different.select("example.*", *carried).groupBy(*DOCUMENT_KEY).agg(listed),
        size=F.coalesce(size, F.lit(0)),
    )
    return (
        Lookup(wanted, found["size"])
        .joined_to(docs.select(*key_columns(), "text"), DOCUMENT_KEY)
        .withColumn("lines", _split_lines("text"))
        .select("lines", F.inline("wanted"))
        .select(
            _mask_line(F.col("lines")[F.col("line_no")], rules).alias("line"), *carried
        )
        .withColumn("line_key", F.xxhash64("line"))
    )


def _attach_line_text(different: DataFrame, lines: DataFrame) -> DataFrame:
    """Those of the different lines that are among ``lines``, each once and with its ``line``."""
    once = lines.repartition("line_key").distinct()
    return snapshot(once.join(different.drop("example").hint("merge"), "line_key"))


def _find_recurring_clusters(
    suspects: DataFrame, lines: DataFrame, rules: TemplateRules
) -> DataFrame:
    """The members of recurring clusters: ``line_key``, and the cluster's ``centre`` and ``size``.

    The most typical line with each cue is tried as a centre first. That settles a large cluster
    without comparing its members with each other. Every line still open is then tried itself, so
    none stays that enough texts have, as it is or with other tokens in its fields.
    """
    cues = snapshot(_select_blocking_keys(suspects, rules))
    rare = Lookup.measure(suspects.filter("texts < needed").select("line_key"))
    holders = rare.joined_to(lines.select("line_key", "copy_key"), ["line_key"])
    holders, members = Lookup.store(holders.distinct()), Lookup.measure(suspects)

    def recurring_around(centres: DataFrame) -> DataFrame:
        pairs = (
            Lookup.store(centres)
            .joined_to(cues, ["place"])
            .select("centre", "line_key")
        )
        return _filter_recurring_clusters(
            _filter_matching_pairs(snapshot(pairs.distinct()), members, rules), holders
        )

    most_typical = F.max(F.struct("weight", "line_key"))["line_key"].alias("centre")
    found = recurring_around(cues.groupBy("place").agg(most_typical))
    still_open = cues.join(found.hint("merge"), "line_key", "left_anti")
    return found.union(
        recurring_around(still_open.selectExpr("place", "line_key AS centre"))
    )


def _select_blocking_keys(suspects: DataFrame, rules: TemplateRules) -> DataFrame:
    """Of a line with at most f fields, those of its f + 1 rarest places that other lines have too.

    A ``place`` is a token at a position in a leaf, and its support the texts that have it, summed
    over different lines. Two lines that differ in no more than f places have a cue in common. A
    line's ``weight`` is the sum of its supports.
    """

    def places(rows: DataFrame) -> DataFrame:
        n_fixed = F.size("tokens") - _max_field_count(rules)
        kept = ("leaf", "line_key", "texts", "n_fixed")
        return (
            rows.withColumn("tokens", _split_tokens("line"))
            .withColumns({"path": _path(rules), "n_fixed": n_fixed})
            .select(*kept, "path", F.posexplode("tokens").alias("at", "token"))
            .select(*kept, F.xxhash64("path", "at", "token").alias("place"))
        )

    rarest_first = F.sort_array(F.collect_list(F.struct("support", "place")))["place"]
    # A line's unshared places are its rarest, and each uses up one of the f + 1.
    cues = F.slice("places", 1, F.size("places") - F.col("n_fixed") + 1)
    small, crowded = (
        shared.groupBy("line_key", "leaf", "n_fixed")
        .agg(rarest_first.alias("places"), F.sum("support").alias("weight"))
        .filter("size(places) >= n_fixed")
        .select("line_key", "weight", F.explode(cues).alias("place"))
        for shared in _shared(suspects, places, "place", support=F.sum("texts"))
    )
    return small.union(crowded)


def _filter_matching_pairs(
    pairs: DataFrame, suspects: Lookup, rules: TemplateRules
) -> DataFrame:
    """The pairs of ``centre`` and ``line_key`` that fit one template."""
    centres = suspects.rows.selectExpr("line_key AS centre", "line AS centre_line")
    pairs = Lookup(centres, suspects.size).joined_to(pairs, ["centre"])
    agreed = F.zip_with(
        "tokens", _split_tokens("centre_line"), lambda a, b: F.when(a == b, a)
    )
    size = F.size("tokens")
    n_agreed = F.size("agreed")
    n_literals = F.size(F.array_remove("agreed", FIELD))
    return snapshot(
        suspects.joined_to(pairs, ["line_key"])
        .withColumn("tokens", _split_tokens("line"))
        .withColumn("agreed", F.array_compact(agreed))
        .filter(size - n_agreed <= _max_field_count(rules))
        .filter(n_literals >= _min_literal_count(size, rules))
        .select("centre", "line_key", "texts", "needed")
    )


def _filter_recurring_clusters(members: DataFrame, holders: Lookup) -> DataFrame:
    """The members of the clusters that enough different texts have.

    One line that recurs by itself decides that, so only the others' ``holders`` are counted.
    """
    clusters = (
        holders.joined_to(members, ["line_key"], "left")
        .groupBy("centre", "needed")
        .agg(
            F.greatest(F.max("texts"), F.count_distinct("copy_key")).alias("at_least"),
            F.sum(F.when(F.isnull("copy_key"), F.col("texts")).otherwise(1)).alias(
                "size"
            ),
        )
        .filter("at_least >= needed")
        .select("centre", "size")
    )
    return Lookup.store(clusters).joined_to(
        members.select("centre", "line_key"), ["centre"]
    )


def _aggregate_template_documents(dropped: DataFrame) -> DataFrame:
    by_id = F.struct(F.isnull("doc_id"), "doc_id", "text_key")
    n_documents = F.count_distinct("copy_key").alias("n_documents")
    return (
        dropped.groupBy("template_key", "copy_key", "text_key")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("template_key")
        .agg(n_documents, F.min(by_id)["text_key"].alias("first_text_key"))
    )


def _exclude_first_occurrences(
    docs: DataFrame, dropped: DataFrame, rules: TemplateRules
) -> DataFrame:
    """The lines to drop, less those that a first holder keeps, in it and in its near copies."""
    losing = Lookup.store(
        dropped.select("text_key", "text_bytes", "line_no", "line_bytes")
        .distinct()
        .groupBy("text_key", "text_bytes")
        .agg(F.sum("line_bytes").alias("lost"))
        .filter(100 * F.col("lost") > rules.spare_over_percent * F.col("text_bytes"))
        .selectExpr("text_key AS first_text_key")
    )
    firsts = losing.joined_to(
        snapshot(_aggregate_template_documents(dropped).drop("n_documents")),
        ["first_text_key"],
    )
    marked = Lookup.store(firsts).joined_to(dropped, ["template_key"], "left")
    pair = ["text_key", "first_text_key"]
    pairs = Lookup.store(marked.select(*pair).dropna().distinct())
    spared = Lookup.store(
        _filter_near_duplicate_pairs(docs, pairs, rules).withColumn(
            "is_spared", F.lit(True)
        )
    )
    return spared.joined_to(marked, pair, "left").filter("is_spared IS NULL")


def _filter_near_duplicate_pairs(
    docs: DataFrame, pairs: Lookup, rules: TemplateRules
) -> DataFrame:
    """The pairs of ``text_key`` and ``first_text_key`` whose shingles are alike enough."""
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    wanted = Lookup.store(
        pairs.rows.selectExpr("first_text_key AS text_key").distinct()
    )
    firsts = _with_shingles(wanted.joined_to(texts, ["text_key"]).distinct(), rules)
    firsts, found = snapshot_with_metrics(
        firsts.selectExpr("text_key AS first_text_key", "shingles AS first_shingles"),
        size=F.coalesce(
            F.sum(64 + 8 * F.size("first_shingles").cast("long")), F.lit(0)
        ),
    )
    paired = snapshot(pairs.joined_to(texts, ["text_key"]))
    paired = Lookup(firsts, found["size"]).joined_to(paired, ["first_text_key"])
    n_first = F.size("first_shingles").cast("long")
    percent = rules.near_copy_percent
    long_enough = paired.filter(100 * word_count(F.col("text")) >= percent * n_first)
    sizes = _with_shingles(long_enough, rules).select(
        *pairs.rows.columns,
        F.size(F.array_intersect("shingles", "first_shingles"))
        .cast("long")
        .alias("common"),
        (F.size("shingles") + n_first).alias("both"),
    )
    is_alike = 100 * F.col("common") >= percent * (F.col("both") - F.col("common"))
    return snapshot(sizes).filter(is_alike).select(*pairs.rows.columns).distinct()


def _with_shingles(texts: DataFrame, rules: TemplateRules) -> DataFrame:
    lowered = F.translate(
        F.trim(normalize_whitespace(F.col("text"))), ascii_uppercase, ascii_lowercase
    )
    count = F.greatest(F.size("words") - rules.near_copy_width + 1, F.lit(1))
    runs = F.arrays_zip(
        *(F.slice("words", at + 1, count) for at in range(rules.near_copy_width))
    )
    shingles = F.array_distinct(F.transform(runs, lambda run: F.xxhash64(run)))
    return texts.withColumn("words", F.split(lowered, " ")).withColumn(
        "shingles", shingles
    )


def _group_lines_by_document(lines: DataFrame) -> Lookup:
    """The sorted ``line_nos`` of each document that has any of these lines."""
    listed = lines.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("line_no")).alias("line_nos")
    )
    size = F.coalesce(F.sum(64 + 4 * F.size("line_nos").cast("long")), F.lit(0))
    stored, found = snapshot_with_metrics(listed, size=size)
    return Lookup(stored, found["size"])


def _first_occurrence() -> Column:
    return F.min(F.struct(*_LINE)).alias("example")


def _normalized_text_hash(text: Column) -> Column:
    """The hash of the text ``evenly_spaced``. Plain replacements spare most texts the regex."""
    for space in "\t\v\f\r\n":
        text = F.replace(text, F.lit(space), F.lit(" "))
    even = F.when(text.contains("  "), F.regexp_replace(text, "  +", " ")).otherwise(
        text
    )
    return F.xxhash64(even)


def _split_lines(text: str) -> Column:
    return F.split(text, "\n")


def _mask_line(line: Column, rules: TemplateRules) -> Column:
    """The line's tokens, one space apart. Those with a digit are fields if enough others remain."""
    spaced = F.trim(normalize_whitespace(line))
    size = word_count(line)
    literals = size - F.regexp_count(spaced, F.lit(_TOKEN_WITH_DIGIT))
    with_fields = F.regexp_replace(spaced, _TOKEN_WITH_DIGIT, FIELD)
    masked = F.when(literals >= _min_literal_count(size, rules), with_fields).otherwise(
        spaced
    )
    # One anchored match takes half the time of a search that starts anew at each character.
    needs_work = ~line.rlike(r"\A[^0-9\x09-\x0D]*+\z") | line.contains("  ")
    return F.when(needs_work, masked).otherwise(F.trim(line))


def _split_tokens(masked: str) -> Column:
    return F.split(masked, " ")


def _path(rules: TemplateRules) -> Column:
    """The path through the tree: the number of tokens, then the leading ones."""
    return F.xxhash64(F.size("tokens"), F.slice("tokens", 1, rules.leading_tokens))


def _min_document_count(rules: TemplateRules) -> Column:
    if_long = min(rules.min_documents_long, rules.min_documents)
    is_long = F.col("n_tokens") > rules.long_line_tokens
    return F.when(is_long, if_long).otherwise(rules.min_documents)


def _min_literal_count(size: Column, rules: TemplateRules) -> Column:
    by_share = F.ceil(size.cast("long") * rules.min_literal_percent / 100)
    return F.greatest(F.least(by_share, F.lit(rules.enough_literals)), F.lit(1))


def _max_field_count(rules: TemplateRules) -> Column:
    size = F.size("tokens")
    by_share = F.floor(size.cast("long") * rules.max_field_percent / 100).cast("int")
    unfixed = size - max(rules.leading_tokens, 1)
    return F.greatest(F.least(by_share, unfixed), F.lit(0))
