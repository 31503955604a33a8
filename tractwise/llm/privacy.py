"""Replace personal data by keyed surrogates of the same kind.

Entities are found by pattern.  Each distinct one gets a surrogate derived from a secret key, so
the same entity reads alike in every document.  Surrogates keep the kind and the format: digits
stay digits in the same places, addresses keep their shape, a person keeps title, gender and
script.  A person named with a title is also found by full, family or given name elsewhere in the
text, and given and family name have surrogates of their own, so all mentions agree.  Proposals that collide with another entity's surrogate, or with an entity of the corpus,
are drawn again until all are distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.llm.storage import stored

#: Titles that announce a name, by gender and script.
TITLES = {
    ("f", "latin"): ["Mrs.", "Ms.", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra."],
    ("m", "latin"): ["Mr.", "Herr", "Monsieur", "Señor", "Sr."],
    ("f", "cyrillic"): ["г-жа", "госпожа"],
    ("m", "cyrillic"): ["г-н", "господин"],
}
#: First names and parts of family names to build surrogates from.
FIRST_NAMES = {
    ("f", "latin"): ["Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sofia"],
    ("m", "latin"): ["Adam", "Daniel", "Felix", "Jonas", "Lucas", "Martin", "Oscar", "Victor"],
    ("f", "cyrillic"): ["Анна", "Вера", "Елена", "Мария", "Нина", "Ольга", "София", "Юлия"],
    ("m", "cyrillic"): ["Антон", "Борис", "Виктор", "Иван", "Лев", "Олег", "Павел", "Юрий"],
}
FAMILY_PARTS = {
    "latin": ["ba", "del", "for", "gar", "hol", "kin", "lem", "mor", "nel", "pol", "ran", "sol", "tar", "ver", "win", "zim"],
    "cyrillic": ["ба", "дел", "фор", "гар", "хол", "кин", "лем", "мор", "нел", "пол", "ран", "сол", "тар", "вер", "вин", "зим"],
}

#: A local part starts where no further character of it precedes, so each word is read once.
_LOCAL = r"""[^\s@<>()\[\]"',;:|]"""
_EMAIL = rf"(?<!{_LOCAL}){_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3}[ .-]?\d{3,4}(?!\d)"
#: National formats with nine digits or more, or any such number after a word for telephone.
_NATIONAL = (r"(?<![\p{L}\d._/+-])(?=(?:\D{0,2}\d){9})(?:\(\d{2,5}\) ?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\d{3}[ .-]\d{3}[ .-]\d{4}"
             r"|0\d{1,4}[ /-]\d{3,4}[ -]?\d{3,5}|0\d(?: \d\d){4}|0\d(?:\.\d\d){4}|0\d(?:-\d\d){4}|0\d{9,10}"
             r"|8[ -]?\(?\d{3}\)?[ -]\d{3}[ -]?\d\d[ -]?\d\d|[6-9]\d\d(?: \d\d){3}|[6-9]\d\d-\d{3}-\d{3}"
             r"|(?<=(?i:tel|phone|mobile|móvil|fax|тел)[\p{L}.:]{0,9} {0,2})\(?\d(?:[ ()./-]{0,2}\d){8,13})(?![.-]?\d)")
_CARD = r"(?<![\d.])\d{4}([ -]?)\d{4}(?:[ -]?\d{4}){2}(?!\d)"
_ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"


def _titles() -> str:
    every = sorted((t for titles in TITLES.values() for t in titles), key=len, reverse=True)
    return "|".join(t.replace(".", r"\.") for t in every)


_NAME = r"(?:\p{Lu}\p{Ll}++|\p{Lu}['’](?=\p{Lu}))(?:['’-]?\p{Lu}\p{Ll}++)*+"
_TITLE = rf"^(?:{_titles()}) "
_PERSON = rf"(?<!\p{{L}})(?:{_titles()}) {_NAME}(?: {_NAME})?"
ENTITY = "|".join((_EMAIL, _PHONE, _CARD.replace("([ -]?)", "[ -]?"), _ADDRESS, _NATIONAL, _PERSON))


def _kind(entity: Column) -> Column:
    return (F.when(entity.contains("@"), "email").when(entity.rlike(rf"^{_ADDRESS}$"), "address")
            .when(entity.rlike(rf"^{_CARD}$"), "card").when(entity.rlike(r"^[+(\d]"), "phone").otherwise("person"))


def _names(person: Column) -> Column:
    """Every way to write the name of a titled person, as ``entity``, with ``kind`` and ``identity``
    of the part it stands for; where persons of a text share one, the smallest ``place`` counts."""
    name = F.regexp_replace(person, _TITLE, "")
    given, family, full = F.substring_index(name, " ", 1), F.substring_index(name, " ", -1), name.contains(" ")
    women = [t for (gender, _), titles in TITLES.items() if gender == "f" for t in titles]
    gender = F.when(F.substring_index(person, " ", 1).isin(women), "f").otherwise("m")
    script = F.when(name.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")

    def part(place, entity, kind, *identity):
        return F.struct(place.alias("place"), entity.alias("entity"), F.lit(kind).alias("kind"),
                        F.concat_ws("|", *identity).alias("identity"))

    last = part(F.when(full, 0).otherwise(2), family, "family", script, family)
    first = [part(F.lit(place), entity, "given", F.concat_ws(" ", gender, script), family, given) for place, entity in ((0, name), (1, given))]
    return F.when(full, F.array(last, *first)).otherwise(F.array(last))


def _identity(kind: Column, entity: Column) -> Column:
    """What two spellings of one entity have in common."""
    return (F.when(kind.isin("phone", "card"), F.regexp_replace(entity, r"\D", ""))
            .when(kind == "email", F.lower(entity)).otherwise(entity))


def _pick(values: list[str], digest: Column, at: int) -> Column:
    number = F.conv(F.substring(digest, at, 4), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, values)), (number % len(values)) + 1)


def _family(script: str, digest: Column, attempt: int) -> Column:
    return F.initcap(F.concat(*[_pick(FAMILY_PARTS[script], digest, at) for at in range(5, 65, 4)[:3 + attempt]]))


def _surrogate(kind: Column, identity: Column, digest: Column, attempt: int) -> Column:
    """A replacement for an identity, drawn from its keyed digest (64 hexadecimal digits).  Names
    get one more part with every attempt, so there are enough of them for any number of entities."""
    byte = [F.conv(F.substring(digest, k, 2), 16, 10).cast("int") for k in (1, 3, 5, 7)]
    address = F.concat_ws(".", (byte[0] % 223 + 1).cast("string"), *[b.cast("string") for b in byte[1:]])
    # one digit from every three hexadecimal ones, as many as needed
    digits = F.array_join(F.transform(F.sequence(F.lit(0), F.length(identity) - 1), lambda i: (F.conv(
        F.substring(F.concat(digest, F.reverse(digest)), i * 3 + 1, F.lit(3)), 16, 10).cast("int") % 10).cast("string")), "")
    local, domain = F.substring_index(identity, "@", 1), F.substring_index(identity, "@", -1)
    number = F.regexp_extract(local, r"(\d*)$", 1)
    parts = FAMILY_PARTS["latin"]
    email = F.concat(_pick(parts, digest, 9), _pick(parts, digest, 13), _pick(parts, digest, 17),
                     *[_pick(parts, digest, at) for at in range(41, 65, 4)[:attempt]], F.lit("."),
                     F.substring(F.conv(F.substring(digest, 21, 10), 16, 10), F.lit(1), F.greatest(F.length(number), F.lit(3))),
                     F.lit("@"), _pick(parts, digest, 33), _pick(parts, digest, 37), F.lit(".example."),
                     F.substring_index(domain, ".", -1))
    family = F.when(identity.startswith("cyrillic|"), _family("cyrillic", digest, attempt)).otherwise(_family("latin", digest, attempt))
    given = F.lit(None).cast("string")
    for (gender, script), names in FIRST_NAMES.items():
        own = F.array_join(F.array(*[_pick(names, digest, at) for at in range(1, 65, 4)[:1 + attempt]]), "-")
        given = F.when(identity.startswith(f"{gender} {script}|"), own).otherwise(given)
    # what stands before the name keeps given names distinct within a family only
    person = F.concat(F.regexp_extract(identity, r"^.*\|", 0), F.when(kind == "family", family).otherwise(given))
    return (F.when(kind == "email", email).when(kind == "address", address)
            .when(kind == "phone", F.concat(F.substring(identity, 1, 1), F.substring(digits, F.lit(2), F.length(digits))))
            .when(kind == "card", digits).otherwise(person))


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``identity`` and its ``surrogate``, all surrogates distinct within their kind and
    none an identity of the table.  ``entities`` has ``kind`` and ``identity``."""
    pending = entities.distinct()
    known = pending.select("kind", F.col("identity").alias("surrogate"))
    done = None
    attempt = 0
    while True:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(attempt), "kind", "identity"), 256)
        proposed = pending.withColumn("digest", digest).select(
            "kind", "identity", _surrogate(F.col("kind"), F.col("identity"), F.col("digest"), attempt).alias("surrogate"))
        order = Window.partitionBy("kind", "surrogate").orderBy("identity")
        taken = known if done is None else known.union(done.select("kind", "surrogate"))
        free = proposed.join(taken.withColumn("taken", F.lit(True)).distinct(), ["kind", "surrogate"], "left")
        round_ = stored(free.withColumn("wins", F.col("taken").isNull() & (F.row_number().over(order) == 1)), "surrogates")
        won = round_.filter("wins").select("kind", "identity", "surrogate")
        done = won if done is None else done.union(won)
        pending = round_.filter("not wins").select("kind", "identity")
        attempt += 1
        if pending.isEmpty():
            return done


def _formatted(entity: Column, surrogate: Column) -> Column:
    """The digits of a surrogate in the places of the entity's digits; other surrogates as they
    are, in capitals where the entity is."""
    place = F.transform(F.sequence(F.lit(1), F.length(entity)), lambda i: F.when(
        F.substring(entity, i, F.lit(1)).rlike(r"\d"),
        F.substring(surrogate, F.length(F.regexp_replace(F.substring(entity, F.lit(1), i), r"\D", "")), F.lit(1)))
        .otherwise(F.substring(entity, i, F.lit(1))))
    return (F.when(surrogate.rlike(r"^\d+$"), F.array_join(place, ""))
            .when((F.upper(entity) == entity) & (F.lower(entity) != entity), F.upper(surrogate)).otherwise(surrogate))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """All columns of ``documents``, with surrogates in ``text``, and ``n_replaced``.

    Found are e-mail and network addresses, phone and card numbers, and persons
    that the text names with a title at least once.
    ``doc_id`` and ``text`` are needed.  A null text stays null with nothing replaced; equal
    entities in repeated rows get equal surrogates; an empty table stays empty; a column named
    ``n_replaced`` is replaced."""
    text = F.col("text").cast("string")
    rows = documents.drop("n_replaced").withColumn("__found", F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))
    some = F.coalesce(F.size("__found") > 0, F.lit(False))
    clean = rows.filter(~some).drop("__found").withColumn("n_replaced", F.lit(0))
    # only texts with entities move: their rows are numbered, their entities looked up
    hit = rows.filter(some).withColumn("__row", F.monotonically_increasing_id()).withColumn(
        "__people", F.array_distinct(F.filter("__found", lambda e: e.rlike(_TITLE))))
    names = F.transform("__people", lambda e: F.regexp_replace(e, _TITLE, ""))
    # in this order a longer name comes before its beginning
    names = F.sort_array(F.array_distinct(F.concat(names, F.flatten(F.transform(names, lambda n: F.split(n, " "))))), asc=False)
    pattern = F.when(F.size("__people") > 0, F.concat(
        F.lit(ENTITY + r"|(?<!\p{L})(?:"), F.array_join(names, "|"), F.lit(r")(?!\p{L})"))).otherwise(F.lit(ENTITY))
    hit = hit.withColumn("__pattern", pattern).withColumn("__found", F.when(
        F.size("__people") > 0, F.regexp_extract_all(text, F.col("__pattern"), F.lit(0))).otherwise(F.col("__found")))
    hit = stored(hit, "personal")
    entity = F.col("entity")
    others = (hit.select("__row", F.explode(F.array_distinct("__found")).alias("entity"))
              .select("__row", F.lit(0).alias("place"), "entity", _kind(entity).alias("kind")).filter("kind <> 'person'")
              .withColumn("identity", _identity(F.col("kind"), entity)))
    people = (hit.select("__row", F.explode("__people").alias("person")).select("__row", F.inline(_names(F.col("person"))))
              .groupBy("__row", "entity").agg(F.min(F.struct("place", "kind", "identity")).alias("best"))
              .select("__row", "best.place", "entity", "best.kind", "best.identity"))
    found = others.union(people)
    table = surrogates(found.select("kind", "identity"), key).withColumn("surrogate", F.when(
        F.col("kind").isin("family", "given"), F.substring_index("surrogate", "|", -1)).otherwise(F.col("surrogate")))
    spelled = (found.join(table, ["kind", "identity"])
               .select("__row", "entity", _formatted(entity, F.col("surrogate")).alias("surrogate"))
               .groupBy("__row").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("__names")))

    def replacement(e: Column) -> Column:
        name = F.regexp_replace(e, _TITLE, "")
        known = F.col("__names")
        own = F.when(name.contains(" "), F.concat_ws(" ", known[name], known[F.substring_index(name, " ", -1)])).otherwise(known[name])
        person = e.rlike(_TITLE) | e.rlike(rf"^{_NAME} {_NAME}$")
        return F.when(person, F.concat(F.regexp_extract(e, _TITLE, 0), own)).otherwise(known[e])

    pieces = F.split(text, F.col("__pattern"), -1)
    put = F.concat(F.transform("__found", replacement), F.array(F.lit("")))
    new = F.array_join(F.flatten(F.zip_with(pieces, put, lambda p, s: F.array(p, s))), "")
    replaced = (hit.join(spelled, "__row").withColumn("text", new).withColumn("n_replaced", F.size("__found"))
                .select(clean.columns))
    return clean.union(replaced)
