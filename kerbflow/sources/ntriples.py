"""Read and write N-Triples, a text format supported by every RDF store and Turtle parser."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.columns import with_pushdown_barrier
from kerbflow.functions.vocabulary import RDF_LANGUAGE_STRING, XSD_STRING
from kerbflow.operators.triples import TRIPLE_COLUMNS
from kerbflow.sources.outputs import publish, resolve_latest_version, save
from kerbflow.workspace import stage

STATEMENT_COLUMNS = (
    "subject",
    "predicate",
    "object_text",
    "object_kind",
    "datatype",
    "language_tag",
)

# Characters that must be escaped in a literal. The backslash goes first to avoid double escaping.
_REQUIRED_ESCAPES = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r"}
# Additional escape sequences that a parser must accept.
_OPTIONAL_ESCAPES = {"\t": "\\t", "\b": "\\b", "\f": "\\f", "'": "\\'"}

# N-Triples grammar patterns. A numeric escape must encode a valid character or a surrogate pair.
_IRI_FORBIDDEN_CHARS = r"""\x00-\x20<>"{}|^`\\"""
_NON_SURROGATE_HEX = r"(?![dD][89a-fA-F])\p{XDigit}{4}"
_NUMERIC_ESCAPE = (
    rf"\\u{_NON_SURROGATE_HEX}|\\u[dD][89abAB]\p{{XDigit}}{{2}}\\u[dD][c-fC-F]\p{{XDigit}}{{2}}"
    rf"|\\U0000{_NON_SURROGATE_HEX}|\\U00(?:0[1-9a-fA-F]|10)\p{{XDigit}}{{4}}"
)
_IRI = rf"<(?:[^{_IRI_FORBIDDEN_CHARS}]++|{_NUMERIC_ESCAPE})*+>"
_BLANK_NODE = r"_:[\w:\xC0-\x{EFFFF}](?:\.*+[-\w:\xB7\xC0-\x{EFFFF}])*+"
_STRING_LITERAL = rf""""(?:[^"\\\n\r]++|\\[tbnrf"'\\]|{_NUMERIC_ESCAPE})*+\""""
_LANGUAGE = r"@([a-zA-Z]++(?:-[a-zA-Z0-9]++)*+)"
_OPTIONAL_WHITESPACE = r"[ \t]*+"
_STATEMENT = _OPTIONAL_WHITESPACE.join(
    [
        r"(?s)\A",
        f"({_IRI}|{_BLANK_NODE})",
        f"({_IRI})",
        f'({_IRI}|{_BLANK_NODE}|{_STRING_LITERAL})(?:(?<="){_OPTIONAL_WHITESPACE}(?:\\^\\^{_OPTIONAL_WHITESPACE}({_IRI})|{_LANGUAGE}))?',
        r"\.",
        r"(?:#.*)?\z",
    ]
)


def to_statements(triples: DataFrame) -> DataFrame:
    """Serialize each triple as a single ``line``, escaping any line breaks."""
    subject, predicate, object_iri, datatype = (
        format_iri(F.col(column)) for column in TRIPLE_COLUMNS
    )
    text = F.col("object_text")
    for char, escape in _REQUIRED_ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(escape))
    literal = F.concat(F.lit('"'), text, F.lit('"^^'), datatype)
    object_term = F.when(F.isnull("datatype"), object_iri).otherwise(literal)
    return triples.select(
        F.concat_ws(" ", subject, predicate, object_term, F.lit(".")).alias("line")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into statement columns, or set ``problem`` if it is malformed.

    Comments and blank lines are dropped. Terms are unescaped and stripped of brackets and quotes,
    and blank node labels are preserved. IRIs may be relative. ``datatype`` and ``language_tag``
    are null unless the line specifies them.
    """
    line = F.col("line")
    # Terms can't contain a line feed, so it can delimit the capture groups of a single regex match.
    terms = F.split(F.regexp_replace(line, _STATEMENT, "$1\n$2\n$3\n$4\n$5"), "\n")
    parsed = with_pushdown_barrier(
        lines.filter(~line.rlike(rf"\A{_OPTIONAL_WHITESPACE}(#|\z)")), "terms", terms
    )
    is_valid = (F.size("terms") == 5) & ~line.contains("\n")
    subject, predicate, object_term, datatype, language = (
        F.when(is_valid, F.nullif(F.get("terms", index), F.lit("")))
        for index in range(5)
    )
    object_kind = F.when(object_term.startswith("<"), "iri").when(
        object_term.startswith("_"), "blank"
    )
    parse_error = (
        F.when(is_valid, None)
        .when(
            ~line.rlike(rf"\A{_OPTIONAL_WHITESPACE}({_IRI}|{_BLANK_NODE})"),
            "bad_subject",
        )
        .when(
            ~line.rlike(
                rf"\A{_OPTIONAL_WHITESPACE}({_IRI}|{_BLANK_NODE}){_OPTIONAL_WHITESPACE}{_IRI}"
            ),
            "bad_predicate",
        )
        .when(~line.rlike(rf"\.{_OPTIONAL_WHITESPACE}(#|\z)"), "unfinished")
        .otherwise("bad_object")
    )
    statement = [
        *map(_decode_term, (subject, predicate, object_term)),
        object_kind.when(is_valid, "literal"),
    ]
    return parsed.select(
        *lines.columns, *statement, _decode_term(datatype), language, parse_error
    ).toDF(*lines.columns, *STATEMENT_COLUMNS, "problem")


def to_triples(statements: DataFrame) -> DataFrame:
    """Convert statements to graph store rows, where literals have a datatype and no language tag."""
    default_datatype = F.when(F.isnull("language_tag"), XSD_STRING).otherwise(
        RDF_LANGUAGE_STRING
    )
    datatype = F.when(
        F.col("object_kind") == "literal", F.coalesce("datatype", default_datatype)
    )
    return statements.withColumn("datatype", datatype).select(*TRIPLE_COLUMNS)


def from_statements(lines: DataFrame) -> DataFrame:
    """Parse lines into triples. A malformed line fails the job."""
    parse_error = F.raise_error(F.concat(F.lit("Can't read the statement: "), "line"))
    return to_triples(
        parse_lines(lines).withColumn("subject", F.coalesce("subject", parse_error))
    )


def write_statements(triples: DataFrame, path: str) -> None:
    """Write triples as N-Triples files, replacing any previous dump."""
    publish(to_statements(triples), path, "text")


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """Read N-Triples files written by this library or another tool into a ``line`` column."""
    return spark.read.text(resolve_latest_version(spark, path)).toDF("line")


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read triples from N-Triples files. A malformed line fails the job."""
    return from_statements(read_statements(spark, path))


def import_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Import N-Triples lines and return the deduplicated statements, with counts in ``copies``.

    Writes the graph store to ``triples`` and malformed lines to ``rejected`` under ``output_dir``.
    """
    malformed_line = F.when(F.isnotnull("problem"), F.col("line")).alias("line")
    counts = stage(
        parse_lines(lines)
        .groupBy(*STATEMENT_COLUMNS, "problem", malformed_line)
        .agg(F.count("*").alias("copies"))
    )
    save(
        counts.filter("problem IS NOT NULL")["line", "problem", "copies"],
        f"{output_dir}/rejected",
    )
    statements = counts.filter("problem IS NULL").select(*STATEMENT_COLUMNS, "copies")
    save(to_triples(statements), f"{output_dir}/triples")
    return statements


def format_iri(text: Column) -> Column:
    """Wrap an IRI in angle brackets, replacing forbidden characters with numeric escapes."""

    def escape_token(token: Column) -> Column:
        escape = F.format_string("\\u%04X", F.ascii(token))
        return F.when(token.rlike(f"[{_IRI_FORBIDDEN_CHARS}]"), escape).otherwise(token)

    tokens = F.regexp_extract_all(
        text, F.lit(f"[{_IRI_FORBIDDEN_CHARS}]|[^{_IRI_FORBIDDEN_CHARS}]+"), 0
    )
    escaped = F.array_join(F.transform(tokens, escape_token), "")
    is_safe = text.rlike(rf"\A[^{_IRI_FORBIDDEN_CHARS}]*+\z")
    return F.concat(F.lit("<"), F.when(is_safe, text).otherwise(escaped), F.lit(">"))


def _decode_term(term: Column) -> Column:
    """Strip a term's brackets or quotes and decode its escape sequences."""

    def unescape_token(token: Column) -> Column:
        hex_digits = F.regexp_replace(token, r"\\[uU]", "")
        # Prepend a byte order mark so that an escaped U+FEFF isn't consumed as one.
        utf32_char = F.decode(
            F.unhex(F.concat(F.lit("0000FEFF"), hex_digits)), "UTF-32"
        )
        decoded = F.when(
            token.startswith("\\u"), F.decode(F.unhex(hex_digits), "UTF-16BE")
        )
        for char, escape in (_REQUIRED_ESCAPES | _OPTIONAL_ESCAPES).items():
            decoded = decoded.when(token == escape, char)
        return decoded.when(token.startswith("\\U"), utf32_char).otherwise(token)

    content = term.substr(F.lit(2), F.length(term) - 2)
    tokens = F.regexp_extract_all(content, F.lit(rf"{_NUMERIC_ESCAPE}|\\.|[^\\]+"), 0)
    return (
        F.when(term.startswith("_"), term)
        .when(
            term.contains("\\"), F.array_join(F.transform(tokens, unescape_token), "")
        )
        .otherwise(content)
    )
