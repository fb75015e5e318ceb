"""Tests for SQL dump parsing. All dumps are synthetic, and some are intentionally malformed."""

from datetime import datetime
from decimal import Decimal
from itertools import cycle

import pytest
from pyspark.sql.types import BinaryType, DecimalType

from reelmart.sources.dump import read_dump
from reelmart.sources.schema_script import read_schemas
from reelmart.sources.schemas import BOOLEAN, ID, TIMESTAMP, TEXT, columns
from tests.support import logged_shuffles, settings, values

NOTES_SCHEMA = columns(id=ID, note=TEXT)


@pytest.fixture
def load(spark, tmp_path):
    def load_notes(text, schema=NOTES_SCHEMA, multiline=False):
        (tmp_path / "dump.sql").write_bytes(text.encode())
        tables = read_dump(
            spark, str(tmp_path), {"notes": schema}, multiline, skipped=["Others"]
        )
        return values(tables["notes"])

    return load_notes


def test_parses_string_literals_and_escapes(load):
    expected_by_literal = {
        "NULL": None,
        "'NULL'": "NULL",
        "''": "",
        r"'it\'s'": "it's",
        "'it''s '''": "it's '",
        r"'\\n is not \n, and \r\t\0'": "\\n is not \n, and \r\t\0",
        r"'ends in \\'": "ends in \\",
        r"'\\\';n; $1'": "\\';n; $1",
        "' a),(b); -- c '": " a),(b); -- c ",
        "'霧 \x85\U0001d49c'": "霧 \x85\U0001d49c",
    }
    rows = ",".join(
        f"({row_id},{literal})" for row_id, literal in enumerate(expected_by_literal)
    )

    assert load(f"INSERT INTO notes VALUES {rows};") == list(
        enumerate(expected_by_literal.values())
    )


def test_long_strings_and_statements_are_not_truncated(load):
    rows = ["(0,'" + r"a\'" * 100_000 + "')", *(f"({n},'x')" for n in range(1, 20_000))]

    loaded_rows = load(f"INSERT INTO notes VALUES {','.join(rows)};")

    assert (len(loaded_rows), loaded_rows[0]) == (20_000, (0, "a'" * 100_000))


@pytest.mark.parametrize("multiline", [False, True])
def test_reads_multi_table_dump_without_buffering_rows(spark, tmp_path, multiline):
    def build_insert(target, row_template, start):
        rows = ",".join(row_template.format(n) for n in range(start, start + 25_000))
        return f"INSERT INTO {target} VALUES {rows};\n"

    dump_path = tmp_path / "dump.sql"
    dump_path.write_text(
        build_insert("notes", "({0},'n{0}')", 0)
        + build_insert("marks", "({0})", 0)
        + build_insert("marks", "({0})", 25_000)
        + build_insert("notes (note, id)", "('n{0}',{0})", 25_000)
    )

    with logged_shuffles(spark, tmp_path) as shuffle_metrics:
        tables = read_dump(
            spark,
            str(dump_path),
            {"notes": NOTES_SCHEMA, "marks": columns(id=ID)},
            multiline,
        )

    assert values(tables["notes"]) == [(n, f"n{n}") for n in range(50_000)]
    assert values(tables["marks"]) == [(n,) for n in range(50_000)]
    assert shuffle_metrics.task_memory < dump_path.stat().st_size / 2


def test_casts_values_to_declared_types(load):
    schema = columns(
        id=ID,
        amount=DecimalType(5, 2),
        at=TIMESTAMP,
        active=BOOLEAN,
        picture=BinaryType(),
    )
    dump = "INSERT INTO notes VALUES (-9007199254740993,-1.50,'2005-04-03 02:30:00.5',1,0x00FF);"

    assert load(dump, schema) == [
        (
            -(2**53) - 1,
            Decimal("-1.50"),
            datetime(2005, 4, 3, 2, 30, 0, 500000),
            True,
            b"\0\xff",
        )
    ]


def test_ignores_comments_session_statements_and_skipped_tables(load):
    dump = (
        "-- it's a dump\r\n\r\nSET AUTOCOMMIT=0;\n/*!40101 SET NAMES utf8 */;\n"
        "INSERT INTO others VALUES (1,2,3);\n insert into `notes` values ( 1 , 'a' ) ; \nCOMMIT;\n"
    )

    assert load(dump) == [(1, "a")]


@pytest.mark.parametrize("endings", [["\n"], ["\r\n"], ["\r\n", "\n"]])
def test_parses_multiline_statements(load, endings):
    lines = (
        "INSERT INTO others VALUES (1);",
        "--",
        "-- Notes;",
        "",
        "SET AUTOCOMMIT=0;",
        "INSERT INTO NOTES VALUES (1,'a;'),",
        "(2,null); -- it's two",
        "COMMIT;",
        "/* More */",
        "insert into shop.notes",
        "(`Note`, id) values",
        "('c',3); INSERT INTO notes (id) VALUES (4);",
    )
    dump = "".join(line + ending for line, ending in zip(lines, cycle(endings)))

    assert load(dump, multiline=True) == [(1, "a;"), (2, None), (3, "c"), (4, None)]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_handles_semicolons_in_comments_and_strings_across_input_splits(
    spark, load, ending
):
    def build_inserts(n):
        return (
            f"/* It's off;\nINSERT INTO notes VALUES (-1,'off');\nall of it;\n*/\n"
            f"INSERT INTO notes VALUES ({n},'a;\n/* b;\nc;\n'), -- one's;\n"
            f"# more\n({n + 1} /* two's; */,'*/ -- #');\nINSERT INTO notes VALUES ({n + 2},NULL);\n"
        )

    dump = "".join(map(build_inserts, range(0, 60, 3))).replace("\n", ending)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "250"}):
        loaded_rows = load(dump, multiline=True)

    expected_notes = ["a;\n/* b;\nc;\n".replace("\n", ending), "*/ -- #", None]
    assert loaded_rows == list(enumerate(expected_notes * 20))


def test_current_time_defaults_use_restore_time(spark, load, tmp_path_factory):
    script = tmp_path_factory.mktemp("schema") / "schema.sql"
    restore_time = datetime(2006, 2, 15, 4, 34)
    script.write_text("""CREATE TABLE notes (id INT, day DATE DEFAULT (CURRENT_DATE),
        made DATETIME DEFAULT now(), at TIMESTAMP NOT NULL DEFAULT CURRENT_TIMESTAMP
        ON UPDATE CURRENT_TIMESTAMP, note TEXT DEFAULT 'NOW()');""")

    schema = read_schemas(spark, str(script), restore_time)["notes"]
    loaded_rows = load("INSERT INTO notes (id) VALUES (1);", schema)

    assert loaded_rows == [
        (1, restore_time.date(), restore_time, restore_time, "NOW()")
    ]


def test_file_truncated_between_rows_raises(load):
    with pytest.raises(ValueError, match="cut short"):
        load(
            "INSERT INTO notes VALUES (1,'a');\nINSERT INTO notes VALUES\n(2,'b')",
            multiline=True,
        )


def test_reads_types_and_defaults_from_schema_script(spark, load, tmp_path_factory):
    script = tmp_path_factory.mktemp("schema") / "schema.sql"
    script.write_text("""
        DROP SCHEMA IF EXISTS shop; -- it's gone
        CREATE TABLE `Notes` (
          id INT UNSIGNED NOT NULL AUTO_INCREMENT,
          kind ENUM('a,b', 'NOT NULL') DEFAULT 'a,b' COMMENT 'default; (none',
          rate DECIMAL(4, 2) NOT NULL default 4.99,
          PRIMARY KEY (id), CONSTRAINT fk FOREIGN KEY (id) REFERENCES others (id)
        ) ENGINE=InnoDB;
        CREATE VIEW kinds AS SELECT kind FROM notes;""")

    schema = read_schemas(spark, str(script))["notes"]

    assert schema.simpleString() == "struct<id:bigint,kind:string,rate:decimal(4,2)>"
    dump = (
        "INSERT INTO notes (id) VALUES (1);\nINSERT INTO notes VALUES (2,NULL,DEFAULT);"
    )
    assert load(dump, schema) == [
        (1, "a,b", Decimal("4.99")),
        (2, None, Decimal("4.99")),
    ]
    with pytest.raises(Exception, match="id must be bigint"):
        load("INSERT INTO notes (kind) VALUES ('a,b');", schema)
    script.write_text("CREATE TABLE notes (id SERIAL);")
    with pytest.raises(ValueError, match="unknown type SERIAL"):
        read_schemas(spark, str(script))


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE notes;",
        "INSERT INTO notes VALUES (1,'cut sho",
        "INSERT INTO notes VALUES (1,'a')",
        "INSERT INTO notes VALUES (1,'a'),(2);",
        "INSERT INTO notes VALUES (1,'a',2,'b');",
        "INSERT INTO notes VALUES (1,'a'); DROP TABLE notes;",
        "INSERT INTO notes VALUES ('one','a');",
        "INSERT INTO notes VALUES (1,oops);",
        "INSERT INTO nots VALUES (1,'a');",
        "INSERT INTO others VALUES (1,'cut sho",
        "INSERT INTO notes (id, colour) VALUES (1,'a');",
        "INSERT INTO notes (id, id) VALUES (1,2);",
    ],
)
def test_invalid_statement_raises_with_file_name(load, statement):
    with pytest.raises(Exception, match=r"bad dump file .*dump\.sql"):
        load(statement)
