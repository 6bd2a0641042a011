"""Replacement of personal data by keyed surrogates of the same type and format.

Emails, phone and card numbers, social security and IP addresses, credentials
and titled names are found with one pattern.  Every different entity gets one
surrogate, derived from a secret key: digits for digits, letters for letters,
a name of the same gender and script.  Spellings of one entity (case of an
email, separators of a number) share it, so references stay consistent.
First names and surnames have surrogates of their own: whoever is named in full
with a title is also recognised by either name alone and without the title,
anywhere in the same text.  Surrogates that two entities would share, or that
equal an entity of the corpus, are drawn again, so different entities stay
different.

All steps are DataFrame operations.  Texts without an entity are never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.shared import quoted
from clickmart.sources.warehouse import cut_lineage, scratch_root

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_MALE, _FEMALE = "Mr|Herr|Monsieur|Señor|Господин|господин", "Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа|госпожа"
_LABEL = r"(?i:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}[\"']?"
_TITLE = rf"(?:{_FEMALE}|{_MALE})\.? "
_NAME = r"\p{Lu}['’]?\p{L}{1,40}+(?:-\p{L}{1,40}+){0,3}+"
_HEX = "[0-9A-Fa-f]{1,4}"
#: Kinds of entities in the order in which they are tried at a place in a text.
PATTERNS = {
    "secret": rf"(?<![A-Za-z0-9]){_LABEL}[A-Za-z0-9_+/-]{{8,}}+|(?<![A-Za-z0-9])AKIA[A-Z0-9]{{12,}}+",
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,8}\.[A-Za-z]{2,24}(?![A-Za-z0-9])",
    "phone": (
        r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
        # Without a country code: ten digits in three parts, or an area code that starts with 0.
        r"|(?:(?<![\p{L}0-9+]|[0-9][.,/-])|(?=\())(?:(?:1[ .-])?(?:\([2-9][0-9]{2}\)[ .-]?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[1-9](?:[ .-][0-9]{2}){4}|(?:\(0[1-9][0-9]{1,3}\) ?|0[1-9][0-9]{1,3}[ /-])[0-9]{3,4}[ -]?[0-9]{3,4})(?![0-9]|[.,/-][0-9])"
    ),
    "ipv6": (
        rf"(?<![\p{{L}}0-9:.])(?:(?:{_HEX}:){{7}}{_HEX}"
        rf"|(?=[A-Fa-f:]{{0,40}}[0-9])[23Ff][0-9A-Fa-f]{{3}}(?::{_HEX}){{0,5}}::(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![\p{{L}}0-9:])"
    ),
    "ip": rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])(?:[0-9]{4}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}|3[068][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{4})(?![0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "person": rf"(?<!\p{{L}}){_TITLE}{_NAME}(?: {_NAME})?",
}
ANY_ENTITY = "|".join(PATTERNS.values())
DIGIT_KINDS = ("phone", "card", "ssn")
MAX_DRAWS = 50

FIRST_NAMES = {
    ("m", "latin"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leon Martin Noel Oscar Paul",
    ("f", "latin"): "Alma Berta Clara Diana Elena Frida Greta Hanna Irene Julia Karin Laura Maria Nora Olga Paula",
    ("m", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Тимур",
    ("f", "cyrillic"): "Алла Вера Галина Дарья Елена Жанна Зоя Инна Кира Лариса Мария Нина Ольга Полина Раиса Софья",
}
SYLLABLES = {"latin": "ba de fi go lu ma ne ri so tu va we ka lo mi no", "cyrillic": "ба де фи го лу ма не ри со ту ва ве ка ло ми но"}


def has_entity(text: Column) -> Column:
    """Whether a text holds an entity; false for null.  A cheap look for what entities are made of comes first."""
    likely = text.rlike("[0-9@=:]")
    for title in [*_FEMALE.split("|"), *_MALE.split("|")]:
        likely |= text.contains(title)
    return F.coalesce(likely & text.rlike(ANY_ENTITY), F.lit(False))


def _draw(digest: Column, place: Column | int, size: int) -> Column:
    """A number below ``size`` from the byte of a hexadecimal digest at a place counted from 1."""
    place = F.lit(place) if isinstance(place, int) else place
    byte = F.substr(digest, (F.pmod(place - 1, F.lit(32)) * 2 + 1).cast("int"), F.lit(2))
    return (F.conv(byte, 16, 10).cast("int") % size).cast("int")


def _characters(value: Column, change) -> Column:
    """``value`` with each character replaced by ``change(character, place)``."""
    places = F.when(F.length(value) > 0, F.sequence(F.lit(1), F.length(value))).otherwise(F.array().cast("array<int>"))
    return F.array_join(F.transform(places, lambda i: change(F.substr(value, i, F.lit(1)), i)), "")


def _scrambled(value: Column, digest: Column) -> Column:
    """Digits become digits and letters letters of the same case; hexadecimal values stay so."""
    hexadecimal = value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")

    def change(letter: Column, place: Column) -> Column:
        drawn = F.when(hexadecimal, _draw(digest, place, 6)).otherwise(_draw(digest, place, 26))
        return (
            F.when(letter.between("0", "9"), _draw(digest, place, 10).cast("string"))
            .when(letter.between("a", "z"), F.char(drawn + 97))
            .when(letter.between("A", "Z"), F.char(drawn + 65))
            .otherwise(letter)
        )

    return _characters(value, change)


def _kind(entity: Column) -> Column:
    """Which pattern an entity fits; a name without a title fits none."""
    found = F.lit("person")
    for kind, pattern in reversed(PATTERNS.items()):
        found = F.when(entity.rlike(f"^(?:{pattern})$"), F.lit(kind)).otherwise(found)
    return found


def _prefix(entity: Column, kind: Column) -> Column:
    """The part that stays as it is: a credential's label, an access key's mark, a title."""
    return (
        F.when(kind == "secret", F.regexp_extract(entity, rf"^(?:{_LABEL}|AKIA)", 0))
        .when(kind == "person", F.regexp_extract(entity, f"^{_TITLE}", 0))
        .otherwise("")
    )


def _expanded(address: Column) -> Column:
    """An IPv6 address in lower case with all eight groups, none with leading zeros."""
    halves = F.split(F.lower(address), "::", 2)
    head, tail = (F.filter(F.split(F.coalesce(F.get(halves, F.lit(i)), F.lit("")), ":"), lambda x: x != "") for i in (0, 1))
    zeros = F.array_repeat(F.lit("0"), F.lit(8) - F.size(head) - F.size(tail))
    return F.array_join(F.transform(F.concat(head, zeros, tail), lambda x: F.regexp_replace(x, "^0+(?=.)", "")), ":")


def _identity(entity: Column, kind: Column) -> Column:
    """What all spellings of one entity other than a person have in common."""
    digits = F.regexp_replace(entity, "[^0-9]", "")
    return (
        F.when((kind == "phone") & entity.rlike("^[(2-9]") & (F.length(digits) == 10) & ~digits.startswith("0"), F.concat(F.lit("1"), digits))
        .when(kind.isin(*DIGIT_KINDS), digits)
        .when(kind == "email", F.lower(entity))
        .when(kind == "ipv6", _expanded(entity))
        .otherwise(F.substr(entity, F.length(_prefix(entity, kind)) + 1))
    )


def _names(entity: Column) -> Column:
    """The one or two names of a person, without the title."""
    return F.split(F.regexp_replace(entity, f"^{_TITLE}", ""), " ")


def _known_names(found: Column) -> Column:
    """``name, identity`` of the names that stand with a title among the entities of a text.

    A surname is the same for everybody who has it; a first name has a gender.
    """

    def named(entity: Column) -> Column:
        names = _names(entity)
        gender = F.when(entity.rlike(f"^(?:{_FEMALE})\\b"), "f:").otherwise("m:")
        return F.transform(
            names,
            lambda name, i: F.struct(name.alias("name"), F.concat(F.when(i == F.size(names) - 1, "s:").otherwise(gender), F.initcap(name)).alias("identity")),
        )

    return F.array_distinct(F.flatten(F.transform(F.filter(found, lambda x: x.rlike(f"^{_TITLE}")), named)))


def _with_untitled(known: Column) -> Column:
    """The pattern of all entities and of the known names, in pairs or alone."""
    quoted = F.array_join(F.array_distinct(F.transform(known, lambda k: k["name"])), "|")  # letters, hyphens and apostrophes only
    names = F.concat(F.lit(f"{ANY_ENTITY}|(?<![\\p{{L}}0-9])(?:"), quoted, F.lit(")(?: (?:"), quoted, F.lit("))?(?![\\p{L}0-9])"))
    return F.when(F.size(known) > 0, names).otherwise(ANY_ENTITY)


def _name(identity: Column, digest: Column, draws: Column) -> Column:
    """A first name of the same gender or a surname, in the same script; made of syllables if the list is used up."""
    found = F.lit(None).cast("string")
    for (gender, script), names in FIRST_NAMES.items():
        first = F.element_at(F.array(*map(F.lit, names.split())), _draw(digest, 1, 16) + 1)
        syllables = F.array(*map(F.lit, SYLLABLES[script].split()))
        parts = F.transform(F.sequence(F.lit(2), draws + F.when(identity.startswith("s:"), 5).otherwise(1)), lambda i: F.element_at(syllables, _draw(digest, i, 16) + 1))
        made = F.initcap(F.array_join(parts, ""))
        own = identity.rlike(f"^[{gender}s]:") & (identity.rlike(r"\p{IsCyrillic}") == F.lit(script == "cyrillic"))
        found = F.when(own, F.when(identity.startswith("s:") | (draws > 1), made).otherwise(first)).otherwise(found)
    return found


def _surrogate(key: str, kind: Column, identity: Column, draws: Column) -> Column:
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, identity, draws.cast("string"), F.lit(key)), 256)
    scrambled = _scrambled(identity, digest)
    # Cards of fewer than 16 digits are told by their first two.
    same = F.when((kind == "card") & (F.length(identity) < 16), 2).otherwise(1)
    numbers = F.concat(F.substr(identity, F.lit(1), same), F.substr(scrambled, same + 1))
    body = F.substr(numbers, F.lit(1), F.length(numbers) - 1)
    checked = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(body, d.cast("string"))))
    ending = F.regexp_extract(identity, r"\.[a-z]+$", 0)
    octets = F.concat_ws(".", *[(_draw(digest, place, 254) + 1).cast("string") for place in range(1, 5)])
    return (
        F.when((kind == "card") & F.call_function("luhn_check", identity), F.concat(body, F.get(checked, F.lit(0)).cast("string")))
        .when(kind.isin(*DIGIT_KINDS), numbers)
        .when(kind == "ip", octets)
        .when(kind == "ipv6", F.concat(F.lit("2001:db8:"), F.array_join(F.array(*[F.substr(digest, F.lit(i), F.lit(4)) for i in range(1, 25, 4)]), ":")))
        .when(kind == "email", F.concat(F.substr(scrambled, F.lit(1), F.length(identity) - F.length(ending)), ending))
        .when(kind == "person", _name(identity, digest, draws))
        .otherwise(scrambled)
    )


def _written(entity: Column, kind: Column, surrogate: Column) -> Column:
    """A surrogate in the spelling of the entity that it replaces."""

    def digit(letter: Column, place: Column) -> Column:
        after = F.length(F.regexp_replace(F.substr(entity, place), "[^0-9]", ""))  # a country code may be left out
        return F.when(letter.between("0", "9"), F.substr(surrogate, F.length(surrogate) - after + 1, F.lit(1))).otherwise(letter)

    value = F.when((kind == "email") & (entity == F.upper(entity)), F.upper(surrogate)).otherwise(surrogate)
    return F.when(kind.isin(*DIGIT_KINDS), _characters(entity, digit)).otherwise(F.concat(_prefix(entity, kind), value))


def distinct_surrogates(entities: DataFrame, key: str, work: str) -> DataFrame:
    """``kind, identity, surrogate`` for distinct ``kind, identity`` rows, no surrogate used twice or in use as an entity."""
    kind, identity = F.col("kind"), F.col("identity")
    bare = F.regexp_replace("identity", "^[mfs]:", "")
    taken = entities.select("kind", bare.alias("surrogate")).distinct()
    drawn = entities.withColumn("draws", F.lit(0))
    for round_no in range(MAX_DRAWS):
        drawn = cut_lineage(
            drawn.select("kind", "identity", "draws", _surrogate(key, kind, identity, F.col("draws")).alias("surrogate")),
            f"{work}/draw-{round_no}",
        )
        first = drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("first"), F.count(F.lit(1)).alias("n"))
        clashing = first.join(taken.withColumn("taken", F.lit(True)), ["kind", "surrogate"], "left").where("n > 1 or taken")
        if clashing.isEmpty():
            return drawn.drop("draws")
        again = F.coalesce(F.col("taken"), F.col("first") != identity, F.lit(False))
        drawn = drawn.join(clashing, ["kind", "surrogate"], "left").select(
            "kind", "identity", (F.col("draws") + again.cast("int")).alias("draws")
        )
    raise RuntimeError(f"no distinct surrogates after {MAX_DRAWS} draws")


def replace_private_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with every personal detail in ``text`` replaced; all columns stay, rows and order of text too.

    The same ``key`` gives the same surrogates for the same corpus.  Null and
    empty texts stay as they are.  Rows are treated one by one, so repeated
    rows and rows without an id are replaced like any other.
    """
    work = scratch_root(documents.sparkSession, "private-data")
    whole = documents.select(F.struct(*map(quoted, documents.columns)).alias("row"))
    text = F.col("row.text")
    found = F.regexp_extract_all(text, F.lit(ANY_ENTITY), F.lit(0))
    marked = whole.where(has_entity(text)).select(F.monotonically_increasing_id().alias("row_id"), "row", found.alias("found"))
    marked = marked.withColumn("known", _known_names(F.col("found"))).withColumn("pattern", _with_untitled(F.col("known")))
    again = F.when(F.size("known") > 0, F.regexp_extract_all(text, F.col("pattern"), F.lit(0))).otherwise(F.col("found"))
    marked = cut_lineage(marked.withColumn("found", again), f"{work}/marked")
    entity, kind = F.col("entity"), F.col("kind")
    places = marked.select("row_id", "known", F.posexplode("found").alias("place", "entity")).withColumn("kind", _kind(entity))

    def identity_of(name: Column) -> Column:
        return F.get(F.filter("known", lambda k: k["name"] == name), F.lit(0))["identity"]

    # A person has one part for each name, anything else has one part.
    of_name = F.transform(_names(entity), lambda name: F.coalesce(identity_of(name), F.concat(F.lit("s:"), F.initcap(name))))
    parts = F.when(kind == "person", of_name).otherwise(F.array(_identity(entity, kind)))
    places = places.select("row_id", "place", "entity", "kind", F.posexplode(parts).alias("part", "identity"))
    places = cut_lineage(places, f"{work}/places")
    surrogates = distinct_surrogates(places.select("kind", "identity").distinct(), key, work)
    written = places.join(surrogates, ["kind", "identity"]).select(
        "row_id", "place", "part",
        F.when((kind == "person") & (F.col("part") > 0), F.concat(F.lit(" "), "surrogate"))
        .otherwise(_written(entity, kind, F.col("surrogate"))).alias("written"),
    )
    whole_name = F.array_join(F.array_sort(F.collect_list(F.struct("part", "written")))["written"], "")
    written = written.groupBy("row_id", "place").agg(whole_name.alias("written"))
    written = written.groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("place", "written"))).alias("new"))
    between = F.when(F.size("known") > 0, F.split(text, F.col("pattern"), -1)).otherwise(F.split(text, ANY_ENTITY, -1))
    spliced = F.array_join(F.zip_with(between, F.col("new.written"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = marked.join(written, "row_id").select(F.col("row").withField("text", spliced).alias("row"))
    untouched = whole.where(~has_entity(text))
    return untouched.unionByName(changed).select("row.*")
