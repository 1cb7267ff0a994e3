"""Line deduplication: drop lines that repeat an earlier line, up to a few edits.

Edits are counted in characters, and in long lines in whole words, of which more may differ the longer the lines
are.

Equal lines meet by hash. Near-equal ones are found by partition: a line is cut into one segment more than the
edits allowed, so two lines within that distance share a segment, at a place that their lengths narrow down to a
few offsets. The lines that share a segment form a group. Small groups are compared pair by pair, and the members of
larger ones with their earliest line. If that leaves members open, the shared segment is cut out of all lines of the
group and the rest is partitioned again: what is left of two near-equal lines is near-equal, too. So a segment that
thousands of otherwise different lines share falls apart into small groups.

Lines of a group become a pair only if their parity sketches allow for it. A sketch has 64 bits, and each word of the
line flips one. An edit changes few words, so sketches that differ in more bits belong to lines that are further apart.

Lines come in the order of (doc_id, line number), and a line goes if any earlier line is within the distance.
Short lines go only if they equal an earlier one, and blank lines stay.
Only DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.llm.sized import broadcast_if_small
from trackspark.session import work_dir


#: Three words or more that begin with a letter, end like a sentence and hold no signs of code.
SENTENCES = r"^\p{L}[^;{}()=]* [^;{}()=]* [^;{}()=]*[.!?]$"


NO_END = 1 << 30
#: Up to this many hashes (8 bytes each) are sent to every task.
KEYS_TO_SEND = 1_000_000


@dataclass(frozen=True)
class LineParams:
    """``max_edits``: edits between lines that count as repeats; ``min_chars``: shorter lines repeat only equal ones.

    ``short_lines``: pattern of the shorter lines that may go at all. With ``SENTENCES``, code keeps its short lines.
    ``word_edits``: pairs of a number of words, rising, and the words that may differ from that length on.
    ``small_group``: lines sharing a segment that are compared pair by pair; ``depth``: how often larger groups are
    partitioned again before their open lines are compared pair by pair as well.
    """

    max_edits: int = 1
    min_chars: int = 30
    word_edits: tuple[tuple[int, int], ...] = ((20, 2), (75, 3), (100, 4))
    short_lines: str = "."
    small_group: int = 32
    depth: int = 1


def word_code(line: Column, min_words: int) -> Column:
    """One character for each word of a line with at least ``min_words`` words; else the empty string.

    Different words get the same character once in 50,000 times.
    """
    words = F.split(line, " ")
    digits = F.transform(words, lambda x: F.hex(F.pmod(F.xxhash64(x), F.lit(50_000)) + 4096))  # four digits each, below the surrogates
    return F.when(F.size(words) >= min_words, F.decode(F.unhex(F.array_join(digits, "")), "UTF-16BE")).otherwise("")


def word_parity(line: Column) -> Column:
    """A sketch of 64 bits: each word flips one. Words with equal characters in ``word_code`` flip the same."""
    bit = lambda x: F.pmod(F.pmod(F.xxhash64(x), F.lit(50_000)), F.lit(64)).cast("int")
    return F.aggregate(F.split(line, " "), F.lit(0).cast("long"), lambda bits, x: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit(x))))


def _offsets(edits: int) -> list[tuple[int, int, int]]:
    """Where a line can hold a segment of a line within ``edits`` that is no longer: (segment, longer by, shift).

    The edits before and after the segment move it by ``shift`` and must stay within the limit together.
    """
    return [
        (i, longer, shift)
        for longer in range(edits + 1)
        for i in range(edits + 1)
        for shift in range(max(-i, longer - (edits - i)), min(i, longer + (edits - i)) + 1)
    ]


def _probes(edits: int, least: int = 0, below: int = NO_END, words: bool = False) -> list[Column]:
    """One struct for each offset. Only shorter lines with ``least`` to under ``below`` units (words or characters) count."""
    fixed = {"words": words, "least": least, "below": below, "edits": edits}
    return [F.struct(*(F.lit(v).alias(k) for k, v in (fixed | {"i": i, "longer": longer, "shift": shift}).items())) for i, longer, shift in _offsets(edits)]


def _line_probes(params: LineParams) -> Column:
    """The probes of a line with ``n_words`` words. Each range of lengths has a constant array."""
    least = _least_words(params)
    # An edited character changes at most two words, so from some length on the words alone find all.
    enough = all(edits >= 2 * params.max_edits for _, edits in params.word_edits)
    levels = [(0, least + params.max_edits + 1 if enough else NO_END, _probes(params.max_edits))]
    ends = [x for x, _ in params.word_edits[1:]] + [NO_END]
    levels += [(start, min(end + edits, NO_END), _probes(edits, start, end, True)) for (start, edits), end in zip(params.word_edits, ends)]
    ranges = F
    for end in sorted({x for start, stop, _ in levels for x in (start, stop)} - {0}):
        ranges = ranges.when(F.col("n_words") < end, F.array(*(x for start, stop, probes in levels if start < end <= stop for x in probes)))
    return ranges


def _segments(table: DataFrame, *keep: str) -> DataFrame:
    """Per probe of a row's ``units`` (a string of ``n_units`` characters, one for each word or character): the columns to keep, ``segment`` (a hash), and what lies where in ``cut``."""
    other = F.col("n_units") - F.col("probe.longer")
    start, stop = (F.floor(other * (F.col("probe.i") + k) / (F.col("probe.edits") + 1)).cast("int") for k in (0, 1))
    placed = table.where((other >= F.col("probe.least")) & (other < F.col("probe.below")))
    placed = placed.select(*keep, "units", "n_units", "probe", other.alias("other"), (start + F.col("probe.shift")).alias("at"), (stop - start).alias("size"))
    placed = placed.where((F.col("at") >= 0) & (F.col("at") + F.col("size") <= F.col("n_units")))
    content = F.xxhash64("probe.words", "probe.edits", "probe.i", "other", F.col("units").substr(F.col("at") + 1, F.col("size")))
    return placed.select(*keep, content.alias("segment"), "probe.edits", "probe.longer", "probe.words", F.struct("at", "size").alias("cut"))


def _without_cuts(units: Column) -> Column:
    """The units that are left when the segments in ``cuts`` are taken out one after the other."""
    return F.aggregate("cuts", units, lambda rest, cut: F.concat(rest.substr(F.lit(1), cut["at"]), rest.substr(cut["at"] + cut["size"] + 1, F.length(rest))))


def _least_words(params: LineParams) -> int:
    """From how many words on whole words may differ."""
    return min((least for least, _ in params.word_edits), default=NO_END)


def _n_words(line: str) -> Column:
    return F.length(line) - F.length(F.replace(F.col(line), F.lit(" "), F.lit(""))) + 1


def _line_segments(lines: DataFrame, params: LineParams) -> DataFrame:
    """The segments by which each line of at least ``min_chars`` characters can meet another."""
    cut = lines.where(F.length("line") >= params.min_chars)
    cut = cut.select("hash", "line", F.length("line").alias("n_chars"), word_code(F.col("line"), _least_words(params)).alias("code"), _n_words("line").alias("n_words"))
    probed = cut.select("*", F.explode(_line_probes(params)).alias("probe"))
    units, n_units = (F.when(F.col("probe.words"), F.col(x)).otherwise(F.col(y)) for x, y in (("code", "line"), ("n_words", "n_chars")))
    return _segments(probed.select("hash", "probe", units.alias("units"), n_units.alias("n_units")), "hash")


def _may_be_near(early: str, late: str, params: LineParams) -> Column:
    """Whether the sketches of two lines, structs with ``bits`` and ``n_words``, allow that they are within the distance."""
    differ = F.bit_count(F.col(f"{early}.bits").bitwiseXOR(F.col(f"{late}.bits")))
    shorter = F.least(F.col(f"{early}.n_words"), F.col(f"{late}.n_words"))
    most = F.lit(0)
    for least, edits in params.word_edits:  # another word flips two bits
        most = F.when(shorter >= least, 2 * edits).otherwise(most)
    return differ <= F.greatest(most, F.lit(3 * params.max_edits))  # a space within a word makes two new ones of it


def _is_near(params: LineParams) -> Column:
    """Whether the lines of a pair are within the distance. Each comparison computes a band only; -1 beyond it."""
    near = F.levenshtein("early_line", "late_line", params.max_edits) >= 0
    shorter = F.least(F.length("early_code"), F.length("late_code"))
    ends = [least for least, _ in params.word_edits[1:]] + [NO_END]
    for (least, edits), below in zip(params.word_edits, ends):
        near = near | ((shorter >= least) & (shorter < below) & (F.levenshtein("early_code", "late_code", edits) >= 0))
    return near


def _lines(docs: DataFrame) -> DataFrame:
    """All lines but blank ones, which set paragraphs apart: their hash, and where they stand."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return lines.where(F.col("line").rlike(r"[^ \t-\r]")).withColumn("hash", F.xxhash64("line"))


def _parted_again(members: DataFrame, texts: DataFrame, params: LineParams) -> DataFrame:
    """The segments of what is left of each member's line, within the group that it belongs to."""
    units = F.when(F.col("words"), F.col("code")).otherwise(F.col("line"))
    rest = members.join(texts.select("hash", "line", "code"), "hash").select(
        F.col("segment").alias("within"), "hash", "open", "cuts", F.col("edits").alias("allowed"), F.col("longer").alias("own"), F.col("words").alias("by_word"), _without_cuts(units).alias("units")
    ).withColumn("n_units", F.length("units"))
    again = F
    for edits in sorted({params.max_edits, *(x for _, x in params.word_edits)}):
        again = again.when(F.col("allowed") == edits, F.array(*_probes(edits)))
    parts = _segments(rest.select("*", F.explode(again).alias("probe")).where("probe.longer = own"), "within", "hash", "open", "cuts", "by_word")
    cuts = F.concat("cuts", F.array("cut")).alias("cuts")
    return parts.select(F.xxhash64("within", "segment").alias("segment"), "hash", "open", "edits", "longer", F.col("by_word").alias("words"), cuts)


def _near_lines(lines: DataFrame, params: LineParams, path: str) -> DataFrame:
    """The hashes of lines that an earlier, different line is near to."""
    spark = lines.sparkSession

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    segments = _line_segments(lines, params).withColumn("cuts", F.array("cut")).drop("cut").withColumn("open", F.lit(True))
    texts = near = None
    for depth in range(params.depth + 1):
        # Segments that different lines share, one of them open, and the lines that have them.
        met = segments.groupBy("segment").agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.max("open").alias("any")).where("low <> high AND any")
        met = broadcast_if_small(stored(f"met-{depth}", met.select("segment")), KEYS_TO_SEND)
        members = stored(f"members-{depth}", segments.join(met, "segment").distinct())
        if texts is None:
            wanted = broadcast_if_small(stored("wanted", members.select("hash").distinct()), KEYS_TO_SEND)
            texts = lines.join(wanted, "hash").groupBy("hash").agg(F.min(F.struct("doc_id", "version", "pos")).alias("first"), F.first("line").alias("line"))
            sketch = F.struct(word_parity(F.col("line")).alias("bits"), _n_words("line").alias("n_words"))
            texts = stored("texts", texts.withColumns({"code": word_code(F.col("line"), _least_words(params)), "sketch": sketch}))

        ranked = stored(f"ranked-{depth}", members.select("segment", "hash", "open").distinct().join(texts.select("hash", "first", "sketch"), "hash"))
        groups = ranked.groupBy("segment").agg(F.count("*").alias("n"), F.min(F.struct("first", "hash", "sketch")).alias("lead"))
        groups = stored(f"groups-{depth}", groups)
        late = ranked.where("open").select("segment", F.col("hash").alias("late"), F.col("first").alias("late_first"), F.col("sketch").alias("late_sketch"))
        large = F.col("n") > (params.small_group if depth < params.depth else NO_END)
        led = late.join(groups.where(large), "segment").where("late <> lead.hash").where(_may_be_near("lead.sketch", "late_sketch", params)).select(F.col("lead.hash").alias("early"), "late")
        pairs = late.join(groups.where(~large).select("segment"), "segment").join(ranked, "segment")
        pairs = pairs.where("first < late_first").where(_may_be_near("sketch", "late_sketch", params))
        found = _verified(led.union(pairs.select(F.col("hash").alias("early"), "late")).distinct(), texts, params)
        near = stored(f"near-{depth}", found if near is None else found.union(near).distinct())

        # Larger groups with open members besides the earliest are parted again, up to the last open member.
        still = ranked.where("open").join(near, "hash", "left_anti").join(groups.where(large), "segment").where("hash <> lead.hash")
        torn = stored(f"torn-{depth}", still.groupBy("segment").agg(F.max("first").alias("last")))
        if torn.isEmpty():
            break
        useful = ranked.join(torn, "segment").where("first <= last").select("segment", "hash")
        settled = near.withColumn("settled", F.lit(True))
        rest = members.drop("open").join(useful, ["segment", "hash"]).join(settled, "hash", "left").withColumn("open", F.col("settled").isNull())
        segments = _parted_again(stored(f"rest-{depth}", rest.drop("settled")), texts, params)
    return near


def _verified(pairs: DataFrame, texts: DataFrame, params: LineParams) -> DataFrame:
    """The later lines (hash) of the pairs (early, late) that are within the distance."""
    for side in ("early", "late"):
        pairs = pairs.join(texts.select(F.col("hash").alias(side), *(F.col(x).alias(f"{side}_{x}") for x in ("line", "code"))), side)
    return pairs.where(_is_near(params)).select(F.col("late").alias("hash")).distinct()


def repeated_lines(docs: DataFrame, params: LineParams = LineParams()) -> DataFrame:
    """Where lines repeat an earlier line: doc_id, version (hash of the text), pos (line number from 0)."""
    spark = docs.sparkSession
    path = work_dir(spark, "line-dedup")
    lines = _lines(docs)
    near = _near_lines(lines, params, path).withColumn("near", F.lit(True))
    place = F.struct("doc_id", "version", "pos")
    may_go = (F.length("line") >= params.min_chars) | F.col("line").rlike(params.short_lines)
    equal = lines.where(may_go).groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    equal.select("hash", "first").join(near, "hash", "full").write.parquet(f"{path}/judged")
    judged = broadcast_if_small(spark.read.parquet(f"{path}/judged"))
    spots = lines.select("hash", "doc_id", "version", "pos").join(judged, "hash").where(F.col("near").isNotNull() | (place != F.col("first")))
    return spots.select("doc_id", "version", "pos")


def drop_repeated_lines(docs: DataFrame, params: LineParams = LineParams()) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and the columns n_lines and n_removed (long).

    Lines end at a line feed. A null text stays null and has no lines; a text may end up empty. Rows with equal
    doc_id and text count as one document. An empty table gives an empty result.
    """
    gone = repeated_lines(docs, params).groupBy("doc_id", "version").agg(F.collect_set("pos").alias("gone"))
    path = work_dir(docs.sparkSession, "line-dedup-documents")
    gone.select(F.col("doc_id").alias("gone_id"), F.col("version").alias("gone_version"), "gone").write.parquet(path)
    gone = broadcast_if_small(docs.sparkSession.read.parquet(path))
    joined = docs.join(gone, (F.col("doc_id") == F.col("gone_id")) & (F.xxhash64("text") == F.col("gone_version")), "left")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    n_lines, n_removed = F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)), F.coalesce(F.size("gone"), F.lit(0))
    n_removed = F.when(F.col("gone").isNull(), 0).otherwise(n_removed)
    return joined.select(*(text.alias(x) if x == "text" else F.col(x) for x in docs.columns), n_lines.cast("long").alias("n_lines"), n_removed.cast("long").alias("n_removed"))
