"""Identity resolution: group the aliases of each person so that studies can count people.

An alias is a distinct full name, usually ``Name <address>``. Two aliases are linked if they share

- a personal address, provided each has no usable multi-word name or one resembling the address;
- a personal address and two words of their names;
- a multi-word name and the local part (before the ``@``) of a personal address;
- both name and address, whatever their values; or
- a multi-word name that does not also appear with someone else's personal address.

Name matching ignores case, accents, encoding, punctuation and word order. People with the same name
but different mailboxes are not merged, nor are people using one shared or placeholder address.
Aliases are linked to these *match keys* rather than to each other, avoiding pairwise comparison.
"""

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sort_array,
    split,
    substring_index,
    translate,
    when,
)

from graphlake.functions.binary import to_hex
from graphlake.operators.components import connected_components
from graphlake.operators.joins import lookup_join
from graphlake.storage.output import OutputFolder
from graphlake.storage.scratch import materialize, store

# Default mailboxes and domains set by tools, and placeholder names copied from tutorials.
ROLE_MAILBOX_PATTERN = (
    "no-?reply|do-?not-?reply|nobody|none|unknown|root|admin|user|git|info|you"
)
PLACEHOLDER_DOMAIN_PATTERN = (
    r"[^.]*|.*\.(invalid|local|localdomain|lan|\(none\))|example\.(com|org|net)"
)
PLACEHOLDER_NAMES = ("Your Name", "No Author", "Unknown User", "John Doe")

# Maps each lowercase accented Latin letter to its base letter.
_ACCENT_FOLDING_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)))
    if letter.islower() and unicodedata.normalize("NFD", letter) != letter
}


def resolve_identities(persons: DataFrame, sensitive_folder: OutputFolder) -> DataFrame:
    """Add ``identity``, the minimum pseudonym among a person's aliases, to the person table.

    ``spelling_count`` is the person's number of aliases, and ``name`` and ``address`` are the
    normalised values used for matching. These are stored only in ``sensitive_folder``; the match
    graph, which is processed outside it, contains only hashes.
    """
    aliases = store(_parse_fullnames(persons), under=sensitive_folder.root).frame
    components = connected_components(_build_match_key_edges(aliases))
    members = materialize(
        aliases.select("node", "sha256_fullname").join(components, "node", "left")
    )
    members = members.selectExpr(
        "sha256_fullname", "coalesce(component, node) AS component"
    )
    identities = members.groupBy("component").agg(
        F.min("sha256_fullname").alias("identity"), count("*").alias("spelling_count")
    )
    resolved = lookup_join(members, identities, ["component"]).drop("component")
    return aliases.join(resolved, "sha256_fullname").select(
        "sha256_fullname", "fullname", "identity", "spelling_count", "name", "address"
    )


def _parse_fullnames(persons: DataFrame) -> DataFrame:
    """Add the normalised ``name`` and ``address``.

    ``full_name`` and ``own_address`` repeat them, but are null if too generic to identify a person.
    """
    decoded_text = "IF(is_valid_utf8(string(fullname)), string(fullname), decode(fullname, 'ISO-8859-1'))"
    address_pattern = r"(?<![^\s<])[^\s<>@]++@[^\s<>]++"
    name_text = regexp_replace("text", rf"<[^<>]*+>|{address_pattern}|\p{{M}}", "")
    unaccented = translate(
        name_text, "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )
    words = sort_array(regexp_extract_all(unaccented, lit(r"[\p{L}\p{N}]+"), 0))
    placeholders = [
        " ".join(sorted(name.lower().split())) for name in PLACEHOLDER_NAMES
    ]
    generic_address_pattern = (
        rf"\A({ROLE_MAILBOX_PATTERN})@|@({PLACEHOLDER_DOMAIN_PATTERN})\z|\A\z"
    )
    name, address = col("name"), col("address")
    return (
        persons.withColumn("text", lower(expr(decoded_text)))
        .withColumns(
            {
                "name": concat_ws(" ", words),
                "address": regexp_extract("text", address_pattern, 0),
            }
        )
        .select(
            *persons.columns,
            to_hex("sha256_fullname").alias("node"),
            "name",
            "address",
            when(name.contains(" ") & ~name.isin(placeholders), name).alias(
                "full_name"
            ),
            when(~address.rlike(generic_address_pattern), address).alias("own_address"),
        )
    )


def _build_match_key_edges(aliases: DataFrame) -> DataFrame:
    """Build edges from each alias to the hashes of its match keys."""
    aliases = aliases.drop("fullname").withColumns(
        {
            "mailbox": substring_index("own_address", "@", 1),
            "words": split("full_name", " "),
        }
    )
    ambiguous_names = (
        aliases.groupBy("full_name")
        .agg((F.min("mailbox") != F.max("mailbox")).alias("has_namesake"))
        .where("has_namesake")
    )
    contains_name_word = (
        "exists(words, word -> length(word) > 2 AND contains(mailbox, word))"
    )
    matches_initials = (
        "sort_array(split(mailbox, '')) = transform(words, word -> left(word, 1))"
    )
    # Pair adjacent sorted words, wrapping around, so that a middle name does not prevent a match.
    word_pairs = (
        "transform(coalesce(words, array()), (word, i) -> concat('words ', own_address, ' ',"
        " concat_ws(' ', sort_array(array(word, words[(i + 1) % size(words)])))))"
    )
    match_keys = (
        f"IF(words IS NULL OR {contains_name_word} OR {matches_initials}, 'address ' || own_address, NULL)",
        "concat('mailbox ', mailbox, ' ', full_name)",
        "concat('spelling ', nullif(concat(name, '<', address), '<'))",
        "concat('name ', IF(has_namesake, NULL, full_name))",
    )
    return (
        lookup_join(aliases, ambiguous_names, ["full_name"], "left")
        .selectExpr(
            "node AS src",
            f"concat(array({', '.join(match_keys)}), {word_pairs}) AS keys",
        )
        .selectExpr("src", "explode(array_compact(keys)) AS key")
        .select("src", sha1("key").alias("dst"))
    )
