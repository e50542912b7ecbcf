from collections import Counter

from quadmart.model.rules import OnDelete
from quadmart.model.tables import PUBLISHED_TABLES, SOURCE_TABLES, SUBJECT_ENTRY


def test_published_schema_declares_all_constraints():
    fields = [field for table in PUBLISHED_TABLES.values() for field in table.fields]
    on_delete_counts = Counter(
        field.parent.on_delete for field in fields if field.parent
    )

    assert len(PUBLISHED_TABLES) == 18
    assert on_delete_counts == {
        OnDelete.RESTRICT: 15,
        OnDelete.CASCADE: 9,
        OnDelete.SET_NULL: 5,
    }
    assert sum(field.check is not None for field in fields) == 27
    assert sum(field.default is not None for field in fields) == 15
    assert sum(field.unique for field in fields) == 3


def test_source_and_published_schemas_have_same_check_constraints():
    def get_check_constraints(tables):
        return sorted(
            field.check for table in tables for field in table.fields if field.check
        )

    assert get_check_constraints(
        [*SOURCE_TABLES.values(), SUBJECT_ENTRY]
    ) == get_check_constraints(PUBLISHED_TABLES.values())


def test_source_tables_are_in_dependency_order():
    names = list(SOURCE_TABLES)
    for index, table in enumerate(SOURCE_TABLES.values()):
        assert {key.parent.table for key in table.foreign_keys} <= set(names[:index])
