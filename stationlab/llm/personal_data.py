"""Find and redact personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (Luhn's sum, parts up to 255, digit counts) find what
is certain.  In what they leave, wider patterns propose more: numbers in groups,
and addresses that spell out "at" or "dot".  Boosted trees score these by their
format and the words before them.

The trees learn from the corpus itself.  Data that the strict patterns confirm is
rewritten as people also write it, without a country code or with "(at)", and so
gives the examples to find.  The others are numbers that the corpus holds besides,
and confirmed data spoilt until it is none, or reads like prose ("at noon.Then").  Examples kept out of the fitting
set the least score that is taken.

The trees become a column expression, so texts are scored where they lie.  All
steps take time in proportion to the length of a text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.llm.columns import bound
from stationlab.session import checkpoint_root

#: In the order in which spans with equal starts are listed.
KINDS = ("email", "ip", "card", "phone")

TREES = 8
DEPTH = 4
#: Of examples kept out of fitting, the least share of personal data to find, and
#: the largest share of the spoilt to take for it.
FOUND, MISTAKEN = 0.99, 0.02

LOCAL = r"A-Za-z0-9._%+-"
DOMAIN = r"[A-Za-z0-9-]++"
# A match begins where a run of its characters does, or where the last match ended.
EMAIL = rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@{DOMAIN}(?:\.{DOMAIN})++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9]){13,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

#: Numbers in groups; addresses with "at" or "dot" in brackets or as words.
NUMBERS = r"(?<![0-9A-Za-z])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}+(?![0-9A-Za-z])"
SPELLED = (
    r"(?i)(?<![A-Z0-9])[A-Z0-9._%+-]{1,64}+(?:@| ?[\[(](?:at|@)[\])] ?| at )[A-Z0-9-]{1,63}+"
    r"(?:(?: ?[\[(](?:dot|\.)[\])] ?| dot |\.)[A-Z0-9-]{1,63}+){1,8}+"
)

#: A text that none of the patterns matches in has none of these.
HINT = r"[0-9@]|(?i:[ (\[]at[ )\]])"
#: Stands for a character of data found before; matches no pattern.
GONE = "\0"
#: Places of matches are added up in blocks of so many.
BLOCK = 64

SPANS = "array<struct<start:int,kind:int,end:int>>"

FEATURES = (
    "spelled", "explicit", "digits", "spaces", "dashes", "dots", "brackets", "groups", "first", "last", "longest", "luhn", "octets",
    "says_phone", "says_card", "says_mail", "says_address",
)
CANDIDATE = f"struct<start:int,kind:int,end:int{''.join(f',{name}:double' for name in FEATURES)}>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the digits pass Luhn's check: every second one from the right counts double."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(number), i, F.lit(1)).cast("int")
        double = 2 * digit
        return total + F.when(i % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)

    return (F.length(number) > 0) & (F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(number), F.lit(1))), F.lit(0), add) % 10 == 0)


def octets(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.(?!$)|$)){4}$")


#: Pattern and further check of each kind.
STRICT: tuple[tuple[str, Callable[[Column], Column]], ...] = (
    (EMAIL, lambda value: F.lit(True)),
    (IP, octets),
    (CARD, lambda value: bound(digits(value), lambda d: F.length(d).between(14, 19) & luhn(d))),
    (PHONE, lambda value: F.length(digits(value)).between(10, 15)),
)


def pieces(text: Column, pattern: str) -> Column:
    """The text as (gap, value): each match and what lies before it; the last value is null."""
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    return F.transform(pairs, lambda p: F.struct(p["gap"].alias("gap"), p["value"].alias("value")))


def before(gap: Column) -> Column:
    return F.lower(F.right(gap, F.lit(24)))


def matches(text: Column, pattern: str) -> Column:
    """Every match with its start and end in characters and the text before it."""
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    total = lambda lengths: F.aggregate(lengths, F.lit(0), lambda held, length: held + length)

    def add(held: Column, pair: Column) -> Column:
        at = held["at"] + F.length(pair["gap"])
        end = at + F.length(pair["value"])
        row = F.struct(at.alias("start"), end.alias("end"), pair["value"].alias("value"), before(pair["gap"]).alias("before"))
        return F.struct(end.alias("at"), F.concat(held["all"], F.array(row)).alias("all"))

    def placed(blocks: Column, lengths: Column) -> Column:
        start = lambda b: F.struct(total(F.slice(lengths, F.lit(1), b)).alias("at"), none.alias("all"))
        return F.flatten(F.transform(blocks, lambda block, b: F.aggregate(block, start(b), add, lambda held: held["all"])))

    def in_blocks(pairs: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK).cast("int")), lambda b: F.slice(pairs, b * BLOCK + 1, BLOCK))
        length = lambda pair: F.length(pair["gap"]) + F.length(pair["value"])
        lengths = lambda own: F.transform(own, lambda block: total(F.transform(block, length)))
        return bound(blocks, lambda own: bound(lengths(own), lambda each: placed(own, each)))

    real = F.filter(pieces(text, pattern), lambda p: p["value"].isNotNull())
    return F.when(text.rlike(pattern), bound(real, in_blocks)).otherwise(none)


def replaced(text: Column, pattern: str, new: Callable[[Column, Column], Column]) -> Column:
    """text with each match replaced by new(match, text before it)."""
    part = lambda p: F.concat(p["gap"], F.when(p["value"].isNotNull(), new(p["value"], p["gap"])).otherwise(""))
    return F.when(text.rlike(pattern), F.array_join(F.transform(pieces(text, pattern), part), "")).otherwise(text)


def without_strict(text: Column, new: Callable[[int, Column], Column]) -> Column:
    """text with strictly found data replaced, kind by kind, by new(kind, value)."""
    def step(left: Column, kind: int) -> Column:
        pattern, check = STRICT[kind]
        return bound(left, lambda own: replaced(own, pattern, lambda value, _: F.when(check(value), new(kind, value)).otherwise(value)))

    return reduce(step, range(len(KINDS)), text)


def strict_matches(text: Column) -> Column:
    """What the strict patterns find: matches with the rank of their kind, by start, then kind."""
    def found(kind: int) -> Column:
        pattern, check = STRICT[kind]
        row = lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["value"].alias("value"), m["before"].alias("before"))
        return F.transform(F.filter(matches(text, pattern), lambda m: check(m["value"])), row)

    return F.array_sort(F.concat(*map(found, range(len(KINDS)))))


def described(value: Column, said: Column, spelled: bool, start: Column, end: Column) -> Column:
    """A candidate with its kind and features."""
    plain = F.regexp_replace(F.regexp_replace(value, r"(?i) ?[\[(](?:at|@)[\])] ?| at ", "@"), r"(?i) ?[\[(](?:dot|\.)[\])] ?| dot ", ".") if spelled else value

    def row(plain: Column, groups: Column, number: Column) -> Column:
        count = lambda kept: F.length(plain) - F.length(F.translate(plain, kept, ""))
        features = {
            "spelled": F.lit(spelled), "explicit": value.rlike(r"(?i)[\[(](at|@|dot|\.)[\])]| dot "), "digits": F.length(number), "spaces": count(" "), "dashes": count("-"), "dots": count("."),
            "brackets": count("()"), "groups": F.size(groups), "first": groups[0], "last": F.element_at(groups, -1),
            "longest": F.array_max(groups), "luhn": luhn(F.right(number, F.lit(19))), "octets": octets(plain),
            "says_phone": said.rlike("phone|tel|call|fax|mobile"), "says_card": said.rlike("card|visa|credit|iban"),
            "says_mail": said.rlike("mail|contact|write"), "says_address": said.rlike(r"\bip\b|address|host"),
        }
        kind = F.when(F.lit(spelled), 0).when(octets(plain), 1).when(F.length(number) > 13, 2).otherwise(3)
        return F.struct(start.alias("start"), kind.alias("kind"), end.alias("end"), *(features[n].cast("double").alias(n) for n in FEATURES)).cast(CANDIDATE)

    groups = lambda own: F.transform(F.array_remove(F.split(own, "[^0-9A-Za-z]+"), ""), F.length)
    return bound(plain, lambda own: bound(F.struct(groups(own).alias("g"), digits(own).alias("d")), lambda x: row(own, x["g"], x["d"])))


def candidates(text: Column) -> Column:
    """What the wider patterns propose, with the features of each."""
    describe = lambda spelled: lambda m: described(m["value"], m["before"], spelled, m["start"], m["end"])
    return F.concat(F.transform(matches(text, NUMBERS), describe(False)), F.transform(matches(text, SPELLED), describe(True)))


def examples(m: Column) -> Column:
    """Candidates made of a strict match: other ways to write it (label 1), and what only looks like it (0)."""
    value, number = m["value"], digits(m["value"])
    grouped = lambda text, *sizes: F.regexp_replace(text, "^" + "".join(f"(.{{{n}}})" for n in sizes) + ".*$", "-".join(f"${i + 1}" for i in range(len(sizes))))
    local = F.regexp_replace(value, r"^\+[0-9]{1,3}[ .-]?", "")
    spoilt = F.concat(F.left(number, F.length(number) - 1), ((F.right(number, F.lit(1)).cast("int") + 1) % 10).cast("string"))
    # Hosts of a corpus may all have three parts; half of the examples lose one.
    short = F.regexp_replace(value, r"@[^.]+\.([^.]+\.)", "@$1")
    mail = lambda at, dot, own=value: F.replace(F.replace(own, F.lit("@"), F.lit(at)), F.lit("."), F.lit(dot))
    ways = {
        0: tuple(
            (mail(at, dot, own), label) for own in (value, short)
            for at, dot, label in ((" (at) ", " (dot) ", 1), (" at ", " dot ", 1), ("[at]", ".", 1), (" at ", ".", 0))
        ),
        1: ((F.concat(F.lit("9"), F.replace(value, F.lit("."), F.lit(".9"))), 0), (F.replace(value, F.lit("."), F.lit("")), 0)),
        2: ((grouped(number, 4, 4, 4, 2), 0), (spoilt, 0), (F.left(number, F.lit(8)), 0), (grouped(number, 4, 2, 2), 0)),
        3: ((local, 1), (F.translate(local, "()", ""), 1), (F.regexp_replace(F.translate(local, "()", ""), "[ -]+", "-"), 1), (F.right(number, F.lit(9)), 0)),
    }
    made = lambda kind: F.array(*(
        F.struct(described(text, m["before"], kind == 0, F.lit(0), F.lit(0)).alias("c"), F.lit(label).cast("double").alias("label")) for text, label in ways[kind]
    ))
    return reduce(lambda rest, kind: F.when(m["kind"] == kind, made(kind)).otherwise(rest), range(1, len(KINDS)), made(0))


def tree_expression(node, row: Column) -> Column:
    """The prediction of a fitted regression tree as a column expression."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(
        row[FEATURES[split.featureIndex()]] <= float(split.threshold()), tree_expression(node.leftChild(), row)
    ).otherwise(tree_expression(node.rightChild(), row))


def counted_examples(docs: DataFrame) -> DataFrame:
    """All examples that docs (text) give: features, label, whether kept out of fitting, and how many are equal."""
    text = F.col("text")
    others = lambda own: F.transform(
        matches(without_strict(own, lambda _, value: F.repeat(F.lit(GONE), F.length(value))), NUMBERS),
        lambda m: F.struct(described(m["value"], m["before"], False, m["start"], m["end"]).alias("c"), F.lit(-1.0).alias("label")),
    )
    taught = F.concat(F.flatten(F.transform(strict_matches(text), examples)), others(text))
    rows = docs.where(text.rlike(HINT)).select(F.explode(taught).alias("e")).select("e.c.*", "e.label")
    kept = F.xxhash64(*FEATURES, "start", "end", "label") % 4 == 0
    return rows.groupBy(*FEATURES, "label", kept.alias("kept")).agg(F.count("*").alias("equal"))


def fitted_choice(docs: DataFrame) -> Callable[[Column], Column]:
    """A condition on candidates, learned from docs (text).

    Other numbers of the corpus may be personal data themselves, so a score says
    only how much alike a candidate is, not how likely.  Per kind of candidate, the
    least score taken is that which 99 % of the examples kept out of fitting reach,
    but no lower than what only 2 % of the spoilt ones reach.  Without examples of
    both sorts there is nothing to tell apart, and no candidate is chosen.
    """
    checkpoint_root(docs.sparkSession)
    rows = counted_examples(docs).orderBy(*FEATURES, "label", "kept").checkpoint()
    fitting = rows.where("NOT kept").withColumn("label", F.greatest("label", F.lit(0.0)))
    if fitting.select("label").distinct().count() < 2:
        return lambda c: F.lit(False)
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(fitting).select("features", "label", "equal")
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7, weightCol="equal").fit(ready)
    trees = [(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees, strict=True)]

    def score(c: Column) -> Column:
        margin = F.lit(0.0)
        for weight, root in trees:
            margin = margin + weight * tree_expression(root, c)
        return 1 / (1 + F.exp(-2 * margin))

    kept = rows.where("kept").withColumn("score", score(F.struct(*FEATURES)))
    reached = lambda label, share: F.percentile(F.when(F.col("label") == label, F.col("score")), F.lit(share), F.col("equal"))
    limits = {r["spelled"]: r for r in kept.groupBy("spelled").agg(reached(1, 1 - FOUND).alias("found"), reached(0, 1 - MISTAKEN).alias("spoilt")).collect()}

    def least(spelled: float) -> Column:
        limit = limits.get(spelled)
        if limit is None or limit["found"] is None:
            return F.lit(2.0)
        # Equal examples may differ in the last digits of their scores.
        return F.lit(max(limit["found"] - 1e-6, (limit["spoilt"] or 0.0) + 1e-6))

    return lambda c: score(c) >= F.when(c["spelled"] == 1, least(1.0)).otherwise(least(0.0))


def spelled_out(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    kind = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind[s["kind"]], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data in every text of docs (doc_id, text).

    Counts and base_sha256 cover the strict patterns; spans also lists what the
    trees add.  Places count characters, and ends are exclusive.  A null text
    counts as empty.  Repeated rows give repeated results.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    chosen, text, none = fitted_choice(docs), F.col("text"), F.array().cast(SPANS)
    places = lambda found: F.transform(found, lambda s: F.struct(s["start"], s["kind"], s["end"])).cast(SPANS)
    hint = text.rlike(HINT)
    more = F.filter(candidates(without_strict(text, lambda _, value: F.repeat(F.lit(GONE), F.length(value)))), chosen)
    found = docs.select(
        "doc_id", F.when(hint, places(strict_matches(text))).otherwise(none).alias("sure"), F.when(hint, places(more)).otherwise(none).alias("more")
    )

    def count(kind: int) -> Column:
        return F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *(count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)),
        F.sha2(spelled_out(F.col("sure")), 256).alias("base_sha256"), spelled_out(F.array_sort(F.concat("sure", "more"))).alias("spans"),
    )


def redacted(docs: DataFrame) -> DataFrame:
    """docs with personal data in text replaced by its kind, as [EMAIL].

    Kinds are replaced one after the other, then what the trees choose of the rest.
    A null text stays null.  Other columns pass through.
    """
    text, names = F.col("text"), F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    chosen = fitted_choice(docs.select("text"))

    def more(text: Column, pattern: str, spelled: bool) -> Column:
        def new(value: Column, gap: Column) -> Column:
            found = described(value, before(gap), spelled, F.lit(0), F.lit(0))
            return bound(found, lambda c: F.when(chosen(c), names[c["kind"]]).otherwise(value))
        return replaced(text, pattern, new)

    clean = bound(without_strict(text, lambda kind, _: names[kind]), lambda own: more(own, NUMBERS, False))
    clean = bound(clean, lambda own: more(own, SPELLED, True))
    return docs.withColumn("text", F.when(text.rlike(HINT), clean).otherwise(text))
