"""Convert chat records in various layouts to canonical turns using only built-in Spark functions.

Each record is a JSON object. Its schema fingerprint is a hash of its nested field paths, such as
``messages[].role``, so it ignores values, key order and the number of turns. Each distinct
fingerprint is matched once against the declared layouts, and the result is joined to the records.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import unpack_row_struct
from tillroll.operators.frequencies import replicate_rows
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import OrderedGroups
from tillroll.workspace import materialize_as_table, releasing_shuffles

# Maximum nesting depth of field paths: the record, its messages, and their content parts.
PATH_DEPTH = 3
_BLOCK_KEYS = ["conv_id", "block"]


def _get_variant_string(value: Column, name: str) -> Column:
    return F.try_variant_get(value, f"$.{name}", "string")


def _get_variant_array(value: Column, path: str = "$") -> Column:
    return F.try_variant_get(value, path, "array<variant>")


def _turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )


@dataclass(frozen=True)
class TurnSpec:
    """Field mapping for a single turn with a fixed ``role``.

    The content comes from the field named by ``text``, with any ``context`` field appended after
    a blank line. An ``optional`` turn is omitted if the field is missing, null or empty.
    """

    role: str
    text: str
    context: str | None = None
    optional: bool = False

    def paths(self) -> list[str]:
        return [] if self.optional else [self.text]

    def turns(self, record: Column) -> Column:
        text = _get_variant_string(record, self.text)
        if self.context:
            text = F.concat_ws(
                "\n\n",
                text,
                F.nullif(_get_variant_string(record, self.context), F.lit("")),
            )
        turns = F.array(_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageListSpec:
    """Field mapping for a list of messages, each an object with a role and text.

    ``aliases`` maps source roles to canonical ones. The text may also be a list of content parts,
    whose ``text`` fields are concatenated.
    """

    list_field: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        return [f"{self.list_field}[].{name}" for name in (self.role, self.text)]

    def turns(self, record: Column) -> Column:
        return F.transform(
            _get_variant_array(record, f"$.{self.list_field}"),
            lambda message: self._turn(message),
        )

    def _turn(self, message: Column) -> Column:
        role = _get_variant_string(message, self.role)
        alias_cases = (
            F.when(role == alias, name) for alias, name in self.aliases.items()
        )
        parts = F.transform(
            _get_variant_array(message, f"$.{self.text}"),
            lambda part: _get_variant_string(part, "text"),
        )
        text = F.coalesce(
            F.array_join(parts, ""), _get_variant_string(message, self.text)
        )
        return _turn(F.coalesce(*alias_cases, role), text)


Layouts = Mapping[str, Sequence[TurnSpec | MessageListSpec]]

SYSTEM_PROMPT = TurnSpec("system", "system", optional=True)
# Layouts of common public chat and instruction datasets. The first matching layout is used.
LAYOUTS: Layouts = {
    "messages": (SYSTEM_PROMPT, MessageListSpec("messages", "role", "content")),
    "speakers": (
        SYSTEM_PROMPT,
        MessageListSpec(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "parts": (MessageListSpec("contents", "role", "parts", {"model": "assistant"}),),
    "instruction": (
        SYSTEM_PROMPT,
        TurnSpec("user", "instruction", "input"),
        TurnSpec("assistant", "output"),
    ),
    "instruction_with_context": (
        TurnSpec("user", "instruction", "context"),
        TurnSpec("assistant", "response"),
    ),
    "completion": (
        SYSTEM_PROMPT,
        TurnSpec("user", "prompt"),
        TurnSpec("assistant", "completion"),
    ),
    "response": (
        SYSTEM_PROMPT,
        TurnSpec("user", "prompt"),
        TurnSpec("assistant", "response"),
    ),
    "question": (
        SYSTEM_PROMPT,
        TurnSpec("user", "question", "context"),
        TurnSpec("assistant", "answer"),
    ),
}


def field_paths(value: Column, depth: int = PATH_DEPTH) -> Column:
    """Return a variant object's sorted, distinct field paths, or an empty array for non-objects."""

    def add_prefix(prefix: Column, paths: Column) -> Column:
        return F.transform(paths, lambda path: F.concat(prefix, path))

    def get_entry_paths(entry: Column) -> Column:
        name, child = entry["key"], entry["value"]
        element_paths = F.flatten(
            F.transform(
                _get_variant_array(child),
                lambda element: field_paths(element, depth - 1),
            )
        )
        return F.concat(
            F.array(name),
            add_prefix(F.concat(name, F.lit(".")), field_paths(child, depth - 1)),
            add_prefix(
                F.concat(name, F.lit("[].")), F.coalesce(element_paths, F.array())
            ),
        )

    fields = F.try_variant_get(value, "$", "map<string, variant>")
    if depth > 1:
        paths = F.flatten(F.transform(F.map_entries(fields), get_entry_paths))
    else:
        paths = F.map_keys(fields)
    return F.coalesce(F.sort_array(F.array_distinct(paths)), F.array())


def build_schema_catalog(
    records_df: DataFrame, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Return ``fingerprint``, ``paths``, ``n_records`` and ``layout`` for each schema in ``record``.

    A layout matches if the schema contains all its required paths. ``layout`` is null when none
    matches; those rows show which layouts still need to be declared.
    """

    def match_layout(name: str) -> Column:
        required_paths = F.array(
            *(F.lit(path) for spec in layouts[name] for path in spec.paths())
        )
        return F.when(F.size(F.array_except(required_paths, "paths")) == 0, name)

    layout = F.coalesce(*map(match_layout, layouts))
    return (
        records_df.select(F.try_parse_json("record").alias("parsed"))
        .groupBy(field_paths(F.col("parsed")).alias("paths"))
        .agg(F.count("*").alias("n_records"))
        .select(F.xxhash64("paths").alias("fingerprint"), "*", layout.alias("layout"))
    )


def normalise_turns(records_df: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Parse ``record`` and add ``fingerprint``, ``layout`` and ``turns`` (role, text) columns.

    Existing columns with these names are replaced. A missing or null role or text becomes an empty
    string. Records that are null, are invalid JSON or match no layout are kept, with null
    ``layout`` and ``turns``.
    """

    def extract_turns(name: str) -> Column:
        turns = F.concat(*(spec.turns(F.col("parsed")) for spec in layouts[name]))
        return F.when(F.col("layout") == name, turns)

    with releasing_shuffles(records_df.sparkSession):
        layout_lookup_df = materialize_as_table(
            build_schema_catalog(records_df, layouts)["fingerprint", "layout"]
        )
    parsed_df = records_df.select(
        F.struct("*").alias("row"), F.try_parse_json("record").alias("parsed")
    )
    parsed_df = parsed_df.withColumn(
        "fingerprint", F.xxhash64(field_paths(F.col("parsed")))
    )
    return unpack_row_struct(
        lookup_join(parsed_df, layout_lookup_df, "fingerprint"),
        fingerprint=F.col("fingerprint"),
        layout=F.col("layout"),
        turns=F.coalesce(*map(extract_turns, layouts)),
    )


def group_turn_rows(df: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into a ``turns`` array per ``part``.

    Each part has at most ``turns_per_part`` turns, so long conversations are distributed across
    tasks. ``part`` is the sort key within a conversation, and ``whole`` flags single-part
    conversations. Rows with duplicate turn numbers are all kept, ordered by role and text, and null
    turn numbers sort last. A null role or text becomes an empty string, rows with a null
    ``conv_id`` form one conversation, and other columns are ignored.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias(
        "number"
    )
    turns_df = df.select(
        "conv_id", turn_number, _turn(F.col("role"), F.col("text")).alias("said")
    )
    turns_df = turns_df.withColumn(
        "block", F.expr(f"number - pmod(number, {turns_per_part})")
    )
    assigned_df = turns_df.withColumn("piece", F.lit(0).cast("long"))
    block_sizes_df = turns_df.groupBy(*_BLOCK_KEYS).count()
    is_oversized = F.col("count") > turns_per_part
    oversized_df = materialize_as_table(block_sizes_df.where(is_oversized))
    is_multipart = ((F.count("*") > 1) | F.bool_or(is_oversized)).alias("in_parts")
    multipart_df = materialize_as_table(
        block_sizes_df.groupBy("conv_id").agg(is_multipart).where("in_parts")
    )
    if not oversized_df.isEmpty():
        split_df = _split_oversized_blocks(
            lookup_join(turns_df, oversized_df, _BLOCK_KEYS, "semi", null_matches=True),
            turns_per_part,
        )
        assigned_df = lookup_join(
            assigned_df, oversized_df, _BLOCK_KEYS, "anti", null_matches=True
        ).unionByName(split_df)
    sorted_turns = F.sort_array(F.collect_list(F.struct("number", "said")))[
        "said"
    ].alias("turns")
    assigned_df = lookup_join(
        assigned_df, multipart_df, "conv_id", "left", null_matches=True
    )
    part_key = F.struct("block", "piece")
    is_single_part = F.col("in_parts").isNull()
    return assigned_df.groupBy(
        "conv_id", part_key.alias("part"), is_single_part.alias("whole")
    ).agg(sorted_turns)


def _split_oversized_blocks(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Split blocks that are oversized due to duplicate turn numbers, using a running row count."""
    turn_counts = OrderedGroups.of(
        turns_df.groupBy(*turns_df.columns).count(), _BLOCK_KEYS, ["number", "said"]
    )
    running_counts_df = turn_counts.with_running_totals(rows=F.col("count")).rows
    piece_index = F.expr(f"(rows_before + copy) div {turns_per_part}").alias("piece")
    return replicate_rows(running_counts_df, F.col("count"), "copy").select(
        *turns_df.columns, piece_index
    )
