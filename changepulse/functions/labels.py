"""Labels derived from event fields: actor, namespace, language and messages."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespace codes of the wiki software and their labels. The four codes -2..1
# stand alone; each even code from 2 up has its label, and the next odd code
# has the same label followed by " Talk".
NAMESPACE_BASE_LABELS = {
    -2: "Media",
    -1: "Special",
    0: "main namespace",
    1: "Talk",
}
NAMESPACE_PAIRED_LABELS = {
    2: "User",
    4: "Wikipedia",
    6: "File",
    8: "MediaWiki",
    10: "Template",
    12: "Help",
    14: "Category",
    100: "Portal",
    108: "Book",
    118: "Draft",
    446: "Education Program",
    710: "TimedText",
    828: "Module",
    2300: "Gadget",
    2302: "Gadget definition",
}
UNKNOWN_NAMESPACE = "unknown"


def namespace_labels() -> dict[int, str]:
    """All 34 known namespace codes with their labels."""
    labels = dict(NAMESPACE_BASE_LABELS)
    for code, label in NAMESPACE_PAIRED_LABELS.items():
        labels[code] = label
        labels[code + 1] = f"{label} Talk"
    return labels


def namespace_label(code: Column) -> Column:
    """Label of a namespace code; ``unknown`` for other codes and null."""
    table = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in sorted(namespace_labels().items())))
    return F.coalesce(F.try_element_at(table, code), F.lit(UNKNOWN_NAMESPACE))


def user_type(bot: Column) -> Column:
    """``bot`` or ``human`` for a boolean flag; null when the flag is null."""
    return F.when(bot, F.lit("bot")).when(~bot, F.lit("human"))


def host_language(host: Column) -> Column:
    """First two characters of a host whose first '.' is its third character, else null.

    No validation or case change: ``EN.x`` gives ``EN``, ``ceb.x`` gives null.
    """
    return F.when(F.instr(host, ".") == 3, F.substring(host, 1, 2))


def update_message(change_type: Column, bot: Column, language: Column, n: Column) -> Column:
    """One readable line per count update, as the windowed-count job logs it."""
    action = F.when(change_type == "new", F.lit("NEW")).when(change_type == "edit", F.lit("EDITED"))
    actor = F.when(bot, F.lit("BOT")).otherwise(F.lit("HUMAN"))
    line = F.concat(
        F.lit("number of "), action, F.lit(" pages of "), actor,
        F.lit(" user-type with url of LANGUAGE "), language, F.lit(": "), n.cast("string"),
    )
    return F.when(language.isNotNull(), line).otherwise(F.lit("no language found"))
