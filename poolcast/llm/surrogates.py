"""Surrogates for personal data, with Spark expressions only.

Mail addresses, phone and card numbers, network addresses, access keys and
titled names are found by patterns. Each gets a replacement of the same kind
and format, derived from a secret key, so the same entity reads the same
everywhere and nobody without the key can guess it. Replacements are checked
against each other and against the originals; an entity whose replacement is
taken gets another one.

A name is replaced word by word, and different words get different ones. So
different full names stay different, and "Mr. John Smith" and "Mr. Smith" still
share their surname. A phone number with and without its country code counts
as two.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolcast.llm.common import materialize, unused

MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа")
#: Further titles between the first one and the name, and the small words inside names. Both stay as they are.
DEGREES = ("Dr", "Prof", "Professor", "Professorin", "Doktor", "Docteur", "Doctor", "Doctora", "Ing")
PARTICLES = ("de", "del", "della", "der", "den", "des", "di", "da", "das", "do", "dos", "du", "la", "las", "le", "les", "los", "el", "al",
             "bin", "bint", "ibn", "ben", "van", "von", "vom", "zu", "zum", "zur", "ten", "ter", "af", "av", "y", "e", "i", "und")
#: First names by gender and script, and the syllables that surnames are made of.
FIRST_NAMES = {
    ("male", "latin"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Leon"),
    ("female", "latin"): ("Alma", "Clara", "Diana", "Elena", "Greta", "Laura", "Nora", "Vera"),
    ("male", "cyrillic"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Олег", "Павел"),
    ("female", "cyrillic"): ("Алла", "Вера", "Дарья", "Елена", "Ирина", "Нина", "Ольга", "Софья"),
}
SYLLABLES = {"latin": ("ba", "de", "fi", "go", "hu", "ka", "le", "mi", "no", "pu", "ra", "se", "ti", "vo", "wa", "ze"),
             "cyrillic": ("ба", "де", "фи", "го", "ху", "ка", "ле", "ми", "но", "пу", "ра", "се", "ти", "во", "ва", "зе")}

_ALPHABETS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝŁŚŠŽ", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЭЮЯ")

_MAIL = r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)++"
_KEY = r"(?<!\w)(?:[0-9a-fA-F]{32,64}|AKIA[0-9A-Z]{16}|ghp_[0-9A-Za-z]{36}|sk-[0-9A-Za-z]{20,64})(?!\w)"
_ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
# With a country code; with an area code in brackets; in groups of three, three and four digits; with a leading zero.
_PHONE = "|".join((
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    r"(?<![\w.+-])(?:1[ .-]?)?\([2-9]\d{2}\)[ .-]?[2-9]\d{2}[ .-]?\d{4}(?!\w)",
    r"(?<![\w.+-])(?:[18][ .-]?)?(?!\((?:19|20)\d\d\))(?=(?:[ ./()-]*\d){8})\(\d{2,5}\)[ ./-]?\d{2,4}(?:[ .-]?\d{2,5}){1,3}(?!\w)",
    r"(?<![\w.+/-])(?:1[ .-])?[2-9]\d{2}(?:-[2-9]\d{2}-|\.[2-9]\d{2}\.)\d{4}(?![\w-]|\.\d)",
    r"(?<![\w.+-])(?<!\d )(?:1 )?[2-9]\d{2} [2-9]\d{2} \d{4}(?![\w-]| ?\d|\.\d)",
    r"(?<![\w.+/:-])(?!\d{1,2}[./-]\d{1,2}[./-]\d{4})(?=(?:[ ./-]?\d){9,12}(?![ ./-]?\d))0\d{1,4}[ ./-]\d{2,9}(?:[ .-]\d{2,5}){0,4}(?!\w)"))
_CARD = r"(?<![\w.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)"
_TITLE = rf"(?:{'|'.join(MALE_TITLES + FEMALE_TITLES)})\.?(?: (?:{'|'.join(DEGREES)})\b\.?)*"
_NAME = r"(?:(?:\p{Lu}\.[ -]?)*\p{Lu}[\p{L}\p{M}]*+(?:['’-][\p{L}\p{M}]++)*+)"
_PARTICLES = rf"(?:(?:{'|'.join(PARTICLES)}) |[dl]['’])*"
_PERSON = rf"(?<!\w){_TITLE}(?: {_PARTICLES}{_NAME})+"
_NAME_WORD = r"\p{Lu}[\p{L}\p{M}]*"
ENTITY = "|".join((_MAIL, _KEY, _ADDRESS, _PHONE, _CARD, _PERSON))


def _kind(entity: Column) -> Column:
    return (F.when(entity.contains("@"), "mail").when(entity.rlike(f"^(?:{_ADDRESS})$"), "address")
            .when(entity.rlike(f"^(?:{_KEY})$"), "key").when(entity.rlike(f"^(?:{_CARD})$"), "card")
            .when(entity.rlike(r"^[+(\d]"), "phone").otherwise("person"))


def _parts(entity: Column) -> Column:
    """What is replaced on its own, as kind and text: each word of a name, else the whole entity.

    The first of several names is a given name, of the gender that the title tells. Initials are no parts.
    """
    kind = _kind(entity)
    name = F.regexp_replace(entity, f"^{_TITLE} ", "")
    given = F.when(F.regexp_replace(F.substring_index(entity, " ", 1), r"\.", "").isin(*FEMALE_TITLES), "female").otherwise("male")
    several = name.rlike(rf"^{_NAME_WORD} (?!(?:y|e|i|und) )")
    words = F.transform(F.regexp_extract_all(name, F.lit(_NAME_WORD), F.lit(0)), lambda word, i: F.struct(
        F.when(F.length(word) == 1, "initial").when((i == 0) & several, given).otherwise("surname").alias("kind"), word.alias("part")))
    return F.when(kind == "person", words).otherwise(F.array(F.struct(kind.alias("kind"), entity.alias("part"))))


def _canonical(entity: Column, kind: Column) -> Column:
    """What makes two spellings the same entity: digits of a number, else lower case."""
    return F.when(kind.isin("phone", "card"), F.regexp_replace(entity, r"\D", "")).otherwise(F.lower(entity))


def _refilled(text: Column, stream: Column, hexadecimal: bool = False) -> Column:
    """`text` with every ASCII letter and digit replaced by one of its class, taken in turn from a hex stream."""
    letters = F.translate(stream, "0123456789", "abcdefabcd" if hexadecimal else "ghijklmnop")
    digits = F.translate(stream, "abcdef", "729416")

    def step(state: Column, c: Column) -> Column:
        at = state["used"] % 128 + 1
        new = (F.when(c.rlike("[0-9]"), F.substring(digits, at, F.lit(1)))
               .when(c.rlike("[a-z]"), F.substring(letters, at, F.lit(1)))
               .when(c.rlike("[A-Z]"), F.upper(F.substring(letters, at, F.lit(1)))).otherwise(c))
        return F.struct(F.concat(state["out"], new).alias("out"),
                        (state["used"] + c.rlike("[0-9A-Za-z]").cast("int")).alias("used"))

    return F.aggregate(F.split(text, ""), F.struct(F.lit("").alias("out"), F.lit(0).alias("used")), step)["out"]


def _pick(choices: tuple[str, ...], stream: Column, at: int | Column) -> Column:
    place = F.conv(F.substring(stream, at, F.lit(2)), 16, 10).cast("int") % len(choices)
    return F.element_at(F.array(*map(F.lit, choices)), place + 1)


def _syllables(stream: Column, script: str, count: Column) -> Column:
    """So many syllables from the third place of a hex stream on."""
    chosen = F.transform(F.sequence(F.lit(1), count), lambda n: _pick(SYLLABLES[script], stream, 2 * n + 1))
    return F.when(count > 0, F.array_join(chosen, "")).otherwise("")


def _name_word(word: Column, kind: Column, stream: Column, attempt: Column) -> Column:
    """A name in the script and case of `word`. Each attempt has more names to choose from than the one before."""
    def made(script: str) -> Column:
        first = F.when(kind == "female", _pick(FIRST_NAMES["female", script], stream, 1)).otherwise(
            _pick(FIRST_NAMES["male", script], stream, 1))
        return F.when(kind == "surname", F.initcap(_syllables(stream, script, attempt + 5))).otherwise(
            F.concat(first, _syllables(stream, script, F.when(attempt > 0, attempt + 1).otherwise(0))))

    new = F.when(word.rlike(r"^\p{IsCyrillic}"), made("cyrillic")).otherwise(made("latin"))
    return F.when(word == F.upper(word), F.upper(new)).otherwise(new)


def _initial(letter: Column, key: str) -> Column:
    """Another letter of the same alphabet, a different one for each."""
    turned = ""
    for letters in _ALPHABETS:
        by = 1 + int(hashlib.sha256(f"{key}|initial".encode()).hexdigest(), 16) % (len(letters) - 1)
        turned += letters[by:] + letters[:by]
    return F.translate(letter, "".join(_ALPHABETS), turned)


def surrogate(entity: Column, kind: Column, attempt: Column, key: str) -> Column:
    """The replacement of one part of an entity: the same for every spelling of it, in the format of this one."""

    def stream(*parts: Column) -> Column:
        seed = F.concat_ws("|", F.lit(key), kind, *parts, attempt.cast("string"))
        return F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("|more")), 256))

    own = stream(_canonical(entity, kind))
    domain = F.substring_index(entity, "@", -1)
    mail = F.concat(_refilled(F.substring_index(entity, "@", 1), own), F.when(attempt > 2, attempt.cast("string")).otherwise(""),
                    F.lit("@"), _refilled(F.substring_index(domain, ".", 1), stream(F.lower(domain))),
                    F.lit(".example."), F.substring_index(domain, ".", -1))
    # 240.0.0.0 to 255.255.255.255 is reserved and reaches nobody.
    octets = [F.conv(F.substring(own, at, 2), 16, 10).cast("int") for at in (1, 3, 5, 7)]
    address = F.concat_ws(".", (240 + octets[0] % 16).cast("string"), *[o.cast("string") for o in octets[1:]])
    prefix = F.regexp_extract(entity, r"^(?:\+\d{1,3}(?=[ .(-])|AKIA|ghp_|sk-)", 0)
    rest = F.substring(entity, F.length(prefix) + 1, F.length(entity))
    number = F.concat(prefix, _refilled(rest, own))
    access = F.when(prefix == "", _refilled(entity, own, hexadecimal=True)).otherwise(number)
    return (F.when(kind == "mail", mail).when(kind == "address", address).when(kind == "key", access)
            .when(kind == "initial", _initial(entity, key))
            .when(kind.isin("male", "female", "surname"), _name_word(entity, kind, own, attempt)).otherwise(number))


def _retries(found: DataFrame, key: str) -> DataFrame:
    """Entities that need another attempt, as kind, canonical and attempt: theirs was taken.

    Only distinct entities are compared, and each group has the few that share one replacement.
    """
    entities = materialize(found.groupBy("kind", "canonical").agg(F.min("entity").alias("entity"))
                           .withColumn("attempt", F.lit(0)), "entities")
    taken = entities.select("kind", F.col("canonical").alias("new")).withColumn("original", F.lit(True))
    while True:
        named = entities.withColumn("new", _canonical(surrogate(F.col("entity"), F.col("kind"), F.col("attempt"), key), F.col("kind")))
        first = named.groupBy("kind", "new").agg(F.min("canonical").alias("holder"), F.count("*").alias("n"))
        clash = first.join(taken, ["kind", "new"], "left").where("n > 1 or original")
        clash = materialize(clash, "taken-surrogates")
        if clash.isEmpty():
            return entities.where("attempt > 0").select("kind", "canonical", "attempt")
        again = F.col("holder").isNotNull() & (F.coalesce("original", F.lit(False)) | (F.col("canonical") != F.col("holder")))
        entities = materialize(named.join(clash, ["kind", "new"], "left").select(
            "kind", "canonical", "entity", (F.col("attempt") + again.cast("int")).alias("attempt")), "entities")


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text",
                          count_col: str = "n_replaced") -> DataFrame:
    """`docs` with surrogates in its text, and the number of replacements as `count_col`.

    A null text stays null, with no replacement. Columns other than the text
    stay as they are; one that is named like `count_col` is replaced.
    """
    every = F.regexp_extract_all(F.col(text_col), F.lit(ENTITY), F.lit(0))
    parts = docs.select(F.col(id_col).alias("id"), F.explode(every).alias("entity")).select("id", F.explode(_parts(F.col("entity"))).alias("p"))
    occurrences = materialize(parts.where("p.kind != 'initial'").select(
        "id", F.col("p.part").alias("entity"), "p.kind", _canonical(F.col("p.part"), F.col("p.kind")).alias("canonical")).distinct(), "found")
    retries = _retries(occurrences, key)
    of, attempts = unused(docs, "_id"), unused(docs, "_attempts")
    by_doc = materialize(
        occurrences.join(retries, ["kind", "canonical"]).groupBy("id")
        .agg(F.map_from_entries(F.collect_set(F.struct(F.concat("kind", F.lit(" "), "entity"), "attempt"))).alias(attempts)), "retries")
    joined = docs.join(by_doc.withColumnRenamed("id", of), F.col(id_col).eqNullSafe(F.col(of)), "left")
    matches, pieces = every, F.split(F.col(text_col), ENTITY, -1)

    def new_part(part: Column) -> Column:
        attempt = F.try_element_at(F.col(attempts), F.concat(part["kind"], F.lit(" "), part["part"]))
        return surrogate(part["part"], part["kind"], F.coalesce(attempt, F.lit(0)), key)

    def woven(kept: Column, names: Column) -> Column:
        return F.array_join(F.zip_with(kept, names, lambda piece, name: F.concat(piece, F.coalesce(name, F.lit("")))), "")

    def new(entity: Column) -> Column:
        title = F.regexp_extract(entity, f"^{_TITLE} ", 0)
        between = F.split(F.substring(entity, F.length(title) + 1, F.length(entity)), _NAME_WORD, -1)
        parts = F.transform(_parts(entity), new_part)
        return F.when(title != "", F.concat(title, woven(between, parts))).otherwise(parts[0])

    changed = woven(pieces, F.transform(matches, new))
    hit = F.col(text_col).rlike(ENTITY)
    return (joined.withColumn(count_col, F.when(hit, F.size(matches)).otherwise(0))
            .withColumn(text_col, F.when(hit, changed).otherwise(F.col(text_col))).drop(of, attempts))
