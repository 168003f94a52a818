"""Find credentials in texts, by fixed forms and by how random a string looks.

Three forms are found by pattern: a value assigned to a name such as
``password``, an access key, and a long hexadecimal number.  Other secrets have
no form but look random.  Two Markov models of characters, one of random
strings and one of ordinary words, names, paths, numbers and separator lines,
say for a string how much likelier the one is than the other; long strings above a threshold per character are
reported too.

Everything is built from Spark's own functions.  Positions are characters
(code points), counted from 0, ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
#: Forms in the order in which they are reported, with the shortest value that counts.
FORMS = {"assign": ASSIGNED, "access": ACCESS, "hex": HEX}
SHORTEST_VALUE = 8

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Mean log-likelihood ratio per character pair from which a string counts as random.
RANDOM_FROM = 0.6
#: The weight, in pairs, of a character's overall frequency in the models.
PRIOR_PAIRS = 10
TRAINING_DOCUMENTS = 1_000
TRAINING_STRINGS = 20_000
#: Words of which names in code and paths are made.
NAME_WORDS = """
    a abstract accept access account action active adapter add address after agent alert alias align all allow
    analysis and angle any api app append apply archive are argument array as assert assign async at attribute audio
    auth author auto available await back background balance bar base batch before begin between bin binary bind bit
    block body boolean border bottom bound branch bridge browser buffer bug build builder bundle button by byte
    cache calculate calendar call callback can cancel capacity card case catalog category cell center chain change
    channel char character chart chat check child class clean clear click client clock clone close cloud cluster
    code collection color column com command comment commit common compare compile complete component compress
    compute config connect connection console constant constraint container content context control convert cookie
    copy core count country cover create credit current cursor custom customer data database date day debug decimal
    decode default define delete delay delivery dependency deploy depth description design detail detect device
    dialog dictionary diff digest directory disable disk dispatch display distance do docs document does domain
    double down download draft driver drop dynamic edge edit editor element email empty enable encode end engine
    ensure entity entry enum environment equals error escape event example exception exchange exclude execute exists
    exit expand expected export expression extend external extract factory failed feature fetch field file filter
    final find first fixture flag float flow focus folder font for form format forward frame framework from front
    full function future generate generator get global graph grid group guard handle handler hash has header health
    height helper hidden history home hook horizontal host hour html http icon id identifier if ignore image
    implementation import in include index info init inner input insert install instance integer interface internal
    interval into invalid invoice is issue item iterator java job join json kernel key keyboard kind label language
    last latest layer layout lazy left legacy length level library license limit line link list listener load local
    location lock log logger login long loop lower machine mail main make manager manifest map margin mark match
    matrix max memory menu merge message metadata method metric middle migration min minute mobile mock mode model
    modified module monitor month mouse move multi name native network new next no node normal not notification null
    number object of off offset old on open operation operator option or order org origin other out output overflow
    overlay override owner package padding page panel parallel parameter parent parse parser partition password path
    pattern payment pending percent permission person phone pipeline pixel plan platform player plugin point policy
    pool port position post prefix prepare press preview previous price primary print priority private process
    processor product profile program progress project promise property protocol provider proxy public pull push
    python quantity query queue quick quote random range rate raw read reader ready receive record recursive
    redirect reduce reference refresh region register registry relation release reload remote remove render repeat
    replace report repository request require reset resize resolve resource response rest restore result resume
    retry return reverse right role root rotate route router row rule run runtime safe sample save scale scan
    schedule schema scope score screen script scroll search second section security segment select selector self
    send separator sequence serial server service session set settings setup shape share shell show side sign signal
    signature simple single site size skip slot small snapshot socket sort source space spec split stack stage
    standard start state static statistics status step stop storage store stream string strip structure style sub
    submit success suffix summary support switch symbol sync syntax system tab table tag target task template temp
    test text theme thread threshold throw time timeout timestamp title to toggle token tool top total trace track
    transaction transfer transform translate tree trigger trim true type unit unknown unique update upload upper url
    usage use user util utils valid validate value variable vector verify version vertical video view virtual
    visible visit wait warning watch web week weight widget width window with word work worker wrapper write writer
    xml year yes zone zoom
""".split()
MASK = "[secret]"


def _matches(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Matches as an array of (start, kind, end), from left to right.

    Splitting at the pattern gives the texts between the matches; adding up
    their lengths and those of the matches gives the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.arrays_zip(found.alias("match"), F.slice(between, 1, F.size(found)).alias("gap"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def add(acc: Column, step: Column) -> Column:
        start = acc.at + step.gap
        end = start + F.length(step.match)
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.concat(acc.spans, span if keep is None else F.when(keep(step.match), span).otherwise(none)).alias("spans"))

    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda acc: acc.spans)
    return F.when(text.rlike(pattern), spans).otherwise(none)


def fixed_forms(text: Column) -> Column:
    """The spans of the three fixed forms by start, then form."""
    value_long_enough = lambda match: F.length(F.regexp_extract(match, ASSIGNED, 2)) >= SHORTEST_VALUE
    return F.array_sort(F.concat(*[
        _matches(text, pattern, kind, value_long_enough if name == "assign" else None)
        for kind, (name, pattern) in enumerate(FORMS.items())]))


@dataclass(frozen=True)
class Randomness:
    """Log-likelihood ratio, random to ordinary, of each pair of neighbouring characters.

    ``ratios`` holds them as comma-joined text, row by row in the order of the alphabet.
    """

    ratios: str

    def per_pair(self, string: Column) -> Column:
        """The mean ratio over the string's character pairs; above 0 it looks random."""
        table = F.split(F.lit(self.ratios), ",").cast("array<double>")

        def step(acc: Column, code: Column) -> Column:
            ratio = F.when(acc.last > 0, F.element_at(table, (acc.last - 1) * len(ALPHABET) + code)).otherwise(0.0)
            return F.struct(code.alias("last"), (acc.total + ratio).alias("total"))

        start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("total"))
        return F.aggregate(_codes(string), start, step, lambda acc: acc.total) / (F.length(string) - 1)


def _codes(string: Column) -> Column:
    """Each character's place in the alphabet, from 1."""
    return F.transform(F.split(string, "(?<=.)(?=.)"), lambda c: F.instr(F.lit(ALPHABET), c))


def train(samples: DataFrame) -> Randomness:
    """Learn from labelled strings: columns ``string`` and ``random`` (boolean).

    Strings with characters outside the alphabet are left out.  Without
    samples every ratio is 0.
    """
    known = samples.where(F.col("string").rlike("^[A-Za-z0-9+/_=-]{2,}$")).select("random", _codes(F.col("string")).alias("codes"))
    pairs = known.select("random", "codes", F.explode(F.sequence(F.lit(2), F.size("codes"))).alias("i"))
    pairs = pairs.select("random", F.element_at("codes", F.col("i") - 1).alias("a"), F.element_at("codes", F.col("i")).alias("b"))
    counts = {(r["random"], r["a"], r["b"]): r["count"] for r in pairs.groupBy("random", "a", "b").count().collect()}
    places = range(1, len(ALPHABET) + 1)

    def log_probabilities(random: bool) -> list[float]:
        """Of each character after each other one; rare pairs lean on how common the character is at all."""
        after = {a: sum(counts.get((random, a, b), 0) for b in places) for a in places}
        alone = {b: sum(counts.get((random, a, b), 0) for a in places) + 0.5 for b in places}
        common = {b: n / sum(alone.values()) for b, n in alone.items()}
        return [log((counts.get((random, a, b), 0) + PRIOR_PAIRS * common[b]) / (after[a] + PRIOR_PAIRS))
                for a in places for b in places]

    return Randomness(",".join(f"{x - y:.4f}" for x, y in zip(log_probabilities(True), log_probabilities(False), strict=True)))


def _made_names(spark: SparkSession) -> DataFrame:
    """Column ``string``: names in all usual spellings, paths, numbers and separator lines, the same ones each time."""
    key = F.col("id")

    def draw(salt: Column | int, below: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(salt) if isinstance(salt, int) else salt), F.lit(below)).cast("int")

    vocabulary = F.split(F.lit(" ".join(NAME_WORDS)), " ")
    words = F.transform(F.sequence(F.lit(1), draw(-1, 4) + 2), lambda i: F.element_at(vocabulary, draw(i, len(NAME_WORDS)) + 1))
    number = F.xxhash64(key, F.lit(-2)).cast("string").substr(F.lit(2), draw(-3, 18) + 1)
    rows = spark.range(TRAINING_STRINGS).select("id", words.alias("words"), number.alias("number"))
    joint = F.element_at(F.array(*map(F.lit, ("_", "-", "/", ""))), draw(-4, 4) + 1)
    mark = F.element_at(F.array(*map(F.lit, "=-_/+")), draw(-5, 5) + 1)
    pascal = F.array_join(F.transform("words", F.initcap), "")
    forms = [
        F.concat(F.element_at("words", 1), F.array_join(F.transform(F.slice("words", 2, 5), F.initcap), "")),
        pascal,
        F.array_join("words", "_"),
        F.upper(F.array_join("words", "_")),
        F.array_join("words", "-"),
        F.array_join("words", "/"),
        F.concat(F.lit("/"), F.array_join("words", "/"), F.lit("/"), pascal),
        F.concat(F.array_join(F.transform("words", lambda w: F.concat(w, joint)), ""), "number"),
        F.concat("number", mark, F.reverse("number")),
        F.repeat(mark, 40),
    ]
    chosen = F.coalesce(*[F.when(key % len(forms) == i, form) for i, form in enumerate(forms)])
    return rows.select(chosen.alias("string"))


def _made_secrets(spark: SparkSession) -> DataFrame:
    """Column ``string``: hashes written in the alphabets of keys; most in base 64, some in hexadecimal digits or letters only."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    encoded = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    hexadecimal = digest.substr(1, 43)
    kind = F.col("id") % 8
    return spark.range(TRAINING_STRINGS).select(
        F.when(kind == 5, hexadecimal).when(kind == 6, F.upper(hexadecimal))
        .when(kind == 7, F.regexp_replace(F.lower(encoded), "[^a-z]", "")).otherwise(encoded).alias("string"))


def labelled_strings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Training strings: names, paths, numbers, separator lines and words of ``docs`` as ordinary ones, encoded hashes as random ones.

    The words are the ``TRAINING_STRINGS`` most frequent ones of at most
    ``TRAINING_DOCUMENTS`` documents, chosen by a hash of their key.  Each
    counts once in lower and once in upper case, so that long documents do not
    outweigh the other strings.
    """
    spark = docs.sparkSession
    chosen = docs.select(key).orderBy(F.xxhash64(key, F.lit(3)), key).limit(TRAINING_DOCUMENTS).distinct()
    words = docs.join(F.broadcast(chosen), key, "left_semi").select(
        F.explode(F.regexp_extract_all(F.col(text), F.lit("[A-Za-z][a-z]+(?:[_-][a-z]+)*"), F.lit(0))).alias("word"))
    frequent = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(TRAINING_STRINGS)
    ordinary = frequent.select(F.explode(F.array("word", F.upper("word"))).alias("string")).union(_made_names(spark))
    return ordinary.withColumn("random", F.lit(False)).union(_made_secrets(spark).withColumn("random", F.lit(True)))


def random_strings(text: Column, model: Randomness, known: Column) -> Column:
    """Spans of long strings that look random and overlap none of the ``known`` spans."""
    spans = _matches(text, CANDIDATE, len(FORMS), lambda match: model.per_pair(match) >= RANDOM_FROM)
    return F.filter(spans, lambda s: ~F.exists(known, lambda k: (k.start < s.end) & (s.start < k.end)))


def find_secrets(docs: DataFrame, model: Randomness, text: str = "text") -> DataFrame:
    """``docs`` with arrays of (start, kind, end): ``fixed`` and ``added`` spans.

    Null texts count as empty and have no spans.  ``kind`` is the place in
    ``FORMS``, or their number for strings found by the models.  Columns of
    these names in ``docs`` are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("fixed", fixed_forms(whole)).withColumn("added", random_strings(whole, model, F.col("fixed")))


def _as_text(spans: Column) -> Column:
    names = F.array(*[F.lit(name) for name in [*FORMS, "random"]])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start, s.end)), ",")


def _count(spans: str, kind: int) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("bigint")


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: number of secrets of each form, a digest of their spans, and all spans."""
    docs = read_table(spark, tables, "documents")
    found = find_secrets(docs.select("doc_id", "text"), train(labelled_strings(docs))).select("doc_id", "fixed", "added")
    counts = [_count("fixed", kind).alias(f"n_{name}") for kind, name in enumerate(FORMS)]
    return found.select("doc_id", *counts, F.sha2(_as_text(F.col("fixed")).cast("binary"), 256).alias("base_sha256"),
                        _as_text(F.array_sort(F.concat("fixed", "added"))).alias("spans"))


def mask_secrets(docs: DataFrame, model: Randomness, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``docs`` with each secret replaced by ``MASK`` and the text's length brought up to date.

    Texts without secrets, and null texts, stay as they are.
    """
    whole = F.struct("*")
    found = docs.select(whole.alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = find_secrets(found, model).withColumn("spans", F.array_sort(F.concat("fixed", "added")))

    def cut(acc: Column, span: Column) -> Column:
        before = F.col("text").substr(acc.at + 1, span.start - acc.at)
        return F.struct(F.greatest(acc.at, span.end).alias("at"), F.concat(
            acc.parts, F.when(span.start >= acc.at, F.array(before, F.lit(MASK))).otherwise(F.array().cast("array<string>"))).alias("parts"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate("spans", nothing, cut, lambda acc: F.concat(
        F.array_join(acc.parts, ""), F.col("text").substr(acc.at + 1, F.length("text"))))
    new = found.withColumn("masked", F.when(F.size("spans") > 0, masked).otherwise(F.col("doc")[text]))
    changed = {text: F.col("masked"), length: F.when(F.size("spans") > 0, F.length("masked")).otherwise(F.col("doc")[length])} \
        if length in docs.columns else {text: F.col("masked")}
    return new.select([changed.get(c, F.col("doc")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
