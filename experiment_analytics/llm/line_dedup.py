"""Line dedup: of lines that are equal or nearly so, anywhere in a corpus, the first one stays.

Two lines are nearly equal if one edit (a character added, removed or changed) turns one into the
other, or if few words do: one, or one in twenty in longer lines.

Both are found by segments: cut a line in one segment more than edits are allowed, and at least
one is untouched. Lines look each other up by these segments, which takes one shuffle of hashes;
only lines that share one with another line are read again and compared.

For characters there are two segments, at the start and the end. Lines that meet are cut finer,
which leaves few false meetings, and are then compared by an edit automaton that handles all
alignments at once in the bits of a few numbers. A group that is still large is cut finer again,
so no group is compared pair by pair unless it is small.

For words the segments lie in a row from both ends of a line. Edits before a segment may have
moved it, by as many words as there are segments before it, and the other line is probed at all of
these places. Many lines may share a segment, as those of a template do. Such lines are split by the
words that are rarest among them: of one more than edits are allowed, one is untouched too.

Texts are long and pairs are many, so a pair is first judged by marks: the number of words of each line,
and 64 bits of which each word turns one over. Only texts of pairs that may be near are fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from experiment_analytics.llm.components import connected_components
from experiment_analytics.llm.text import WORD, stored, text_or_empty

# White space other than the blank.
ODD_BLANKS = "\t\n\x0b\x0c\r"
EDITS = 1
GROUP_LIMIT = 64
WORDS_PER_EDIT = 20
LEAST_WORDS = 8
# Words of a segment, in lines of fewer words than WORDS_PER_EDIT and in others.
SEGMENTS = (4, 10)
# Lines of more words may differ in two, which also covers a character that joins or parts two words.
MOST_WORDS_BY_CHARACTER = 2 * WORDS_PER_EDIT
# Lines that make up more than one in so many are fewer than that, so a list of them is short.
COMMON_SHARE = 1000
# What a key stands for: a segment at its own place or at another, or, from 0 on, characters.
OWN, PROBE = -1, -2
# So many lines to read again are sent to every task; more are shuffled.
BROADCAST_LINES = 2_000_000


def within_edits(a: Column, b: Column, edits: int = EDITS) -> Column:
    """Whether at most ``edits`` character edits turn one array of characters into the other.

    ``rows[e]`` holds, as bits, how far the place in ``a`` may be ahead of or behind that in
    ``b`` after ``e`` edits. Each character of ``b`` moves all of them at once.
    """
    band = range(-edits, edits + 1)
    mask = (1 << len(band)) - 1

    def step(state: Column, character: Column) -> Column:
        at = state.at
        same = sum((F.when(F.get(a, at + d).eqNullSafe(character), 1 << (d + edits)).otherwise(0) for d in band), F.lit(0))
        rows: list[Column] = []
        for e in range(edits + 1):
            row = state[f"row{e}"].bitwiseAND(same)
            if e:
                less = state[f"row{e - 1}"]  # changed here; or one more in b; or one more in a
                row = row.bitwiseOR(less).bitwiseOR(F.shiftright(less, 1)).bitwiseOR(F.shiftleft(rows[-1], 1)).bitwiseAND(F.lit(mask))
            rows.append(row)
        return F.struct((at + 1).alias("at"), *[row.alias(f"row{e}") for e, row in enumerate(rows)])

    start = F.struct(F.lit(0).alias("at"), *[
        F.lit(sum(1 << (d + edits) for d in range(e + 1))).alias(f"row{e}") for e in range(edits + 1)])
    ahead = F.size(a) - F.size(b)
    met = F.aggregate(b, start, step, lambda s: sum((s[f"row{e}"].bitwiseAND(F.call_function("shiftleft", F.lit(1), ahead + edits))
                                                     for e in range(edits + 1)), F.lit(0)) > 0)
    return (F.abs(ahead) <= edits) & met


def _words(line: Column) -> Column:
    odd = [F.contains(line, F.lit(blank)) for blank in ODD_BLANKS]
    plain = F.when(odd[0] | odd[1] | odd[2] | odd[3] | odd[4], F.translate(line, ODD_BLANKS, " " * len(ODD_BLANKS))).otherwise(line)
    return F.array_remove(F.split(plain, " "), "")


def _word_edits(count: Column) -> Column:
    """How many words may differ if the shorter line has so many."""
    return F.greatest(F.lit(1), F.floor(count / WORDS_PER_EDIT).cast("int"))


def within_word_edits(a: Column, b: Column) -> Column:
    """Whether few enough word edits turn one array of words into the other.

    Each different word becomes one character, so that the edit distance of strings counts words.
    The characters come from hashes. Where two different words get the same one, which is rare, they
    are numbered instead.
    """
    edits = _word_edits(F.least(F.size(a), F.size(b)))

    def hashed(words: Column) -> Column:
        return F.transform(words, lambda word: F.xxhash64(word).bitwiseAND(F.lit(0xFFFFF)))

    def numbered(words: Column) -> Column:
        known = F.array_distinct(F.concat(a, b))
        return F.transform(words, lambda word: F.array_position(known, word))

    def near(codes) -> Column:
        def spelled(words: Column) -> Column:
            return F.decode(F.unhex(F.array_join(F.transform(codes(words), lambda code: F.lpad(F.hex(code + 0x10000), 8, "0")), "")), "UTF-32")
        return F.call_function("levenshtein", spelled(a), spelled(b), edits) >= 0

    maybe = (F.abs(F.size(a) - F.size(b)) <= edits) & (F.size(F.array_except(a, b)) <= edits)
    apart = F.size(F.array_distinct(F.concat(a, b))) == F.size(F.array_distinct(F.concat(hashed(a), hashed(b))))
    return F.when(~maybe, False).when(~near(hashed), False).when(apart, True).otherwise(near(numbered))


def _around(line: Column, shorter: Column, block: Column, level: int) -> tuple[Column, Column]:
    """A hash of what surrounds one of ``2 ** level`` blocks of a line, and the block itself.

    ``shorter`` is the length of the shorter line of a pair: its blocks are laid from the start,
    and the rest from the end, so a longer partner has the additional character in the block.
    """
    start = F.shiftright(shorter * block, level)
    after = shorter - F.shiftright(shorter * (block + 1), level)
    key = F.xxhash64(shorter, block, F.left(line, start), F.right(line, after))
    return key, F.substring(line, start + 1, F.char_length(line) - start - after)


def _version(text: Column) -> Column:
    """A number from 0 that tells texts with the same id apart, in steps that leave room for the
    numbers of their lines."""
    return F.shiftleft(F.shiftright(F.crc32(text), 1), 32)


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line that has a word: its place and text."""
    text = text_or_empty(text_col)
    return (docs.select(F.col(id_col).alias("id"), _version(text).alias("version"), F.posexplode(F.split(text, "\n")).alias("n", "line"))
            .where(F.col("line").rlike(WORD)).select(F.struct("id", (F.col("version") + F.col("n")).alias("number")).alias("place"), "line"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", near_length: int = 20) -> DataFrame:
    """``place`` of every line that repeats an earlier one, and ``first``, the place of the first
    line of its class.

    A place is a struct of the document's id and a number. The low 32 bits of the number count
    the lines from 0, the others depend on the text, so different texts may share an id.

    A class joins equal lines, lines one edit apart if the shorter has ``near_length`` characters
    or more, and lines of 8 words or more that differ in one word, or in one of 20 words of the
    shorter; other lines must be equal. Lines are ordered by place, null ids first.
    Lines without a word belong to no class. Equal lines are recognised by 128 bits of hash.
    """
    texts = _lines(docs, id_col, text_col).withColumns({"hash": F.xxhash64("line"), "hash2": F.xxhash64(F.lit(1), "line")})
    same = ["hash", "hash2"]
    seen = stored(texts.select("place", *same), "line-hashes")
    distinct = seen.groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    common = stored(distinct.where(F.col("copies") * COMMON_SHARE > seen.count()), "common-lines")

    # Copies of a very common line would all gather at its keys, so only its first one is looked at.
    once = texts.join(F.broadcast(common.select(*same, F.col("first").alias("kept"), F.col("copies").alias("known"))), same, "left").where("kept is null or kept = place")
    meeting = stored(_meeting(once, near_length), "line-keys")
    needed = _few(meeting.select("hash").distinct(), meeting)
    lines = stored(once.join(needed, "hash").groupBy(*same).agg(F.min(F.struct("place", "line")).alias("one"), F.coalesce(F.max("known"), F.count("*")).alias("copies"))
                   .select("hash", "one.*", "copies", _marks(_words(F.col("one.line"))).alias("marks")), "line-texts")
    cut = lines.join(_few(meeting.where("own is null"), meeting), "hash").select("place", "line", "shorter", "block")
    words = meeting.where("own is not null").select("key", "hash")
    parts = connected_components(_near_links(cut).unionByName(_word_links(words, lines)))

    moved = parts.where("node != component").select(F.col("node").alias("first"), "component")
    firsts = stored(distinct.join(moved, "first", "left").where("copies > 1 or component is not null")
                    .select(*same, F.coalesce("component", "first").alias("first")), "line-firsts")
    # The copies of a very common line stay where they are and do not gather in one task.
    often = F.broadcast(firsts.join(F.broadcast(common.select(*same)), same))
    named = seen.join(often, same).unionByName(seen.join(often, same, "left_anti").join(firsts, same))
    return named.where("place != first").select("place", "first")


def _few(rows: DataFrame, counted: DataFrame) -> DataFrame:
    """``rows`` to be joined, sent to every task if the stored table ``counted``, which has no fewer, is short."""
    return F.broadcast(rows) if counted.count() <= BROADCAST_LINES else rows


def _marks(words: Column) -> Column:
    """The number of words, and 64 bits of which each word turns one over."""
    bits = F.aggregate(words, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(word).bitwiseAND(F.lit(63)).cast("int"))))
    return F.struct(F.size(words).alias("size"), bits.alias("bits"))


def _maybe_near(a: Column, b: Column) -> Column:
    """Whether lines with these marks may be few word edits apart: an edit turns two bits over at most."""
    edits = _word_edits(F.least(a.size, b.size))
    return (F.abs(a.size - b.size) <= edits) & (F.bit_count(a.bits.bitwiseXOR(b.bits)) <= 2 * edits)


def _meeting(texts: DataFrame, near_length: int) -> DataFrame:
    """The keys that different lines share, with the hashes of these lines. Keys of characters tell
    ``shorter`` and ``block``, see :func:`_around`, and keys of words ``own``."""
    hashed = F.transform(_words(F.col("line")), lambda word: F.xxhash64(word))
    texts = texts.select("hash", "line", F.char_length("line").alias("length"), hashed.alias("words")).withColumn("count", F.size("words"))
    line, length, count = F.col("line"), F.col("length"), F.col("count")
    few_words = count <= MOST_WORDS_BY_CHARACTER

    def side(size: int, segments: Column) -> Column:
        """Segments in a row from the start, or from the end if the size is below 0."""
        return F.struct(F.lit(None).cast("bigint").alias("key"), F.lit(None).cast("int").alias("kind"), F.lit(size).alias("size"),
                        segments.cast("int").alias("segments"))

    def characters(less: int, block: int) -> Column:
        wanted = few_words & (length - less >= near_length)
        return F.struct(F.when(wanted, _around(line, length - less, F.lit(block), 1)[0]).alias("key"), (2 * (length - less) + block).alias("kind"),
                        F.lit(0).alias("size"), F.when(wanted, 1).alias("segments"))

    short, long = SEGMENTS  # a line at the border may meet lines of both kinds
    has_short, has_long, edits = count.between(LEAST_WORDS, WORDS_PER_EDIT), count >= WORDS_PER_EDIT, _word_edits(count)
    sides = F.array(*[characters(less, block) for less in range(EDITS + 1) for block in (0, 1)],
                    side(short, F.when(has_short, 1)), side(-short, F.when(has_short, 1)),
                    side(long, F.when(has_long, F.floor((edits + 2) / 2))), side(-long, F.when(has_long, F.floor((edits + 1) / 2))))
    # One row for each key, as functions on arrays of keys take several times as long.
    rows = (texts.select("hash", "words", "count", F.inline(sides)).where("segments is not null")
            .select("*", F.explode(F.sequence(F.lit(0), F.col("segments") - 1)).alias("i"))
            .select("*", F.explode(F.sequence(-F.col("i"), F.col("i"))).alias("moved")))
    size, i, moved = F.col("size"), F.col("i"), F.col("moved")
    before = i * F.abs(size) + moved  # words between the segment and its end of the line
    start = F.when(size > 0, before).otherwise(count + size - before)
    keys = (rows.where((before >= 0) & (before + F.abs(size) <= count))
            .select("hash", F.when(size == 0, F.col("key")).otherwise(F.xxhash64(size, i, F.slice("words", start + 1, F.abs(size)))).alias("key"),
                    F.when(size == 0, F.col("kind")).when(moved == 0, OWN).otherwise(PROBE).alias("kind")))
    of_key = Window.partitionBy("key")
    shared = keys.select("*", (F.min("hash").over(of_key) != F.max("hash").over(of_key)).alias("shared"), F.max("kind").over(of_key).alias("most"))
    kind = F.col("kind")
    return (shared.where((F.col("most") > PROBE) & F.col("shared")).distinct()
            .select("hash", "key", F.when(kind < 0, kind == OWN).alias("own"), F.when(kind >= 0, F.shiftright(kind, 1)).alias("shorter"),
                    F.when(kind >= 0, kind.bitwiseAND(F.lit(1))).alias("block")))


def _near_links(cut: DataFrame) -> DataFrame:
    """Pairs of places ``a``, ``b`` of lines one edit apart; ``cut`` has lines by block."""
    level, links = 1, None
    while True:
        level += 2
        finer = cut.select("place", "line", "shorter", F.explode(F.transform(
            F.sequence(F.lit(0), F.lit(3)), lambda k: F.col("block") * 4 + k)).alias("block"))
        key, inside = _around(F.col("line"), F.col("shorter"), F.col("block"), level)
        finer = finer.select("place", "line", "shorter", "block", key.alias("key"), inside.alias("inside"))
        sizes = finer.groupBy("key").agg(F.count("*").alias("lines")).where("lines > 1")
        # A block of one character has few fillings, so its groups are small by nature.
        finest = F.col("shorter") <= 1 << level
        met = finer.join(sizes, "key").withColumn("ready", (F.col("lines") <= GROUP_LIMIT) | finest)

        found = stored(_compare(met.where("ready")), "line-links")
        links = found if links is None else links.unionByName(found)
        cut = stored(met.where("not ready").select("place", "line", "shorter", "block"), "line-texts")
        if cut.isEmpty():
            return links


def _word_links(met: DataFrame, lines: DataFrame) -> DataFrame:
    """Links that join all lines which few word edits part; ``met`` has the hashes of lines by key."""
    size = F.count("*").over(Window.partitionBy("key"))
    marked = lines.select("hash", "copies", "marks")
    met = stored(met.select("key", "hash").distinct().withColumn("lines", size).join(marked, "hash"), "line-groups")
    central, left = _to_centres(met, lines)
    few = _to_each_other(left, met.where(F.col("lines") <= GROUP_LIMIT), lines)

    # Large groups with lines far from the centre: their lines meet again by the rarest words that each has, as
    # counted over all such lines.
    large = met.where(F.col("lines") > GROUP_LIMIT).join(left.select("key").distinct(), "key").select("hash").distinct()
    held = lines.select("hash", "copies", "marks", _words(F.col("line")).alias("words")).join(_few(large, met), "hash")
    number = F.row_number().over(Window.partitionBy("hash", "word").orderBy("at"))
    single = (held.select("hash", "copies", "marks", F.posexplode(F.transform("words", lambda word: F.xxhash64(word))).alias("at", "word"))
              .select("hash", "copies", "marks", F.xxhash64("word", number).alias("key")))
    often = F.count("*").over(Window.partitionBy("key"))
    rank = F.row_number().over(Window.partitionBy("hash").orderBy("often", "key"))
    split = (single.withColumn("often", often).withColumn("rank", rank)
             .where((F.col("rank") <= _word_edits(F.col("marks.size")) + 1) & (F.col("often") > 1)))
    split = stored(split.select("key", "hash", "copies", "marks"), "line-groups")
    central_again, left_again = _to_centres(split, lines)
    return central.unionByName(few).unionByName(central_again).unionByName(_to_each_other(left_again, split, lines)).distinct()


def _to_centres(groups: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links from the lines of each group to its most common one, and ``key``, ``one`` and ``marks`` of those too far from it."""
    centre = groups.groupBy("key").agg(F.max(F.struct("copies", "hash", "marks")).alias("centre"))
    tried = groups.join(centre, "key").where("hash != centre.hash").select("key", F.col("hash").alias("one"), "marks", "centre")
    maybe = tried.where(_maybe_near(F.col("marks"), F.col("centre.marks")))
    near = stored(_near_words(maybe.select(F.col("one").alias("a"), F.col("centre.hash").alias("b")), lines), "line-links")
    left = tried.join(near, (F.col("one") == F.col("a")) & (F.col("centre.hash") == F.col("b")), "left_anti").select("key", "one", "marks")
    return near.select("place_a", "place_b").toDF("a", "b"), left


def _to_each_other(left: DataFrame, groups: DataFrame, lines: DataFrame) -> DataFrame:
    """Links between the lines ``left`` over and all lines of their groups."""
    others = groups.select("key", F.col("hash").alias("other"), F.col("marks").alias("other_marks"))
    pairs = left.join(others, "key").where((F.col("one") != F.col("other")) & _maybe_near(F.col("marks"), F.col("other_marks")))
    near = _near_words(pairs.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")), lines)
    return near.select("place_a", "place_b").toDF("a", "b")


def _near_words(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Of pairs of hashes ``a``, ``b`` those of lines that few word edits part, with ``place_a`` and ``place_b``."""
    pairs = stored(pairs.distinct(), "line-pairs")
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("hash"))
    # Both texts of a pair come together by one shuffle, which a line with many partners does not skew.
    texts = lines.select("hash", "place", "line").join(_few(ends, pairs), "hash")
    of_a = F.col("hash") == F.col("a")
    both = texts.groupBy("a", "b").agg(*[F.max(F.when(end, F.struct("place", "line"))).alias(name) for name, end in (("one", of_a), ("other", ~of_a))])
    # The words are found once, not at each place where the comparison names them.
    words = F.array(F.struct(_words(F.col("one.line")).alias("a"), _words(F.col("other.line")).alias("b")))
    near = F.exists(words, lambda pair: within_word_edits(pair.a, pair.b))
    return both.where(near).select("a", "b", F.col("one.place").alias("place_a"), F.col("other.place").alias("place_b"))


def _compare(met: DataFrame) -> DataFrame:
    """Links between the lines of each key whose blocks are one edit apart."""
    characters = F.regexp_extract_all("inside", F.lit("(?s)."), F.lit(0))
    groups = met.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("place", characters.alias("inside")))).alias("lines"))
    pairs = F.flatten(F.transform("lines", lambda x, i: F.transform(
        F.filter("lines", lambda y, j: (j > i) & within_edits(x.inside, y.inside)),
        lambda y: F.struct(x.place.alias("a"), y.place.alias("b")))))
    return groups.select(F.inline(pairs)).distinct()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, see :func:`repeated_lines`, and with
    ``dropped_lines``, their numbers from 0.

    A null text stays null, and a text of which every line goes becomes empty. Rows that repeat
    both id and text are treated as one document and keep the same lines; rows that share only
    an id, or have none, are documents of their own. A column ``dropped_lines`` is replaced.
    """
    number = F.col("place.number")
    gone = (repeated_lines(docs, id_col, text_col, **options)
            .groupBy(F.col("place.id").alias("id"), F.shiftleft(F.shiftright(number, 32), 32).alias("version"))
            .agg(F.sort_array(F.collect_set(number.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int"))).alias("gone")))
    rows = docs.drop("dropped_lines").select(F.struct("*").alias("row"))  # as one value, no column of it can clash
    old = F.col("row")[text_col]
    found = (rows.join(gone, F.col("row")[id_col].eqNullSafe(F.col("id")) & (_version(text_or_empty(old)) == F.col("version")), "left")
             .select("row", F.coalesce("gone", F.array().cast("array<int>")).alias("gone"), F.split(old, "\n").alias("lines")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    text = F.when(F.size("gone") == 0, old).otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    return found.select(F.col("row").withField(text_col, text).alias("row"), F.col("gone").alias("dropped_lines")).select("row.*", "dropped_lines")
