from tests.support import assert_same_rows, make_df, load, write_tables
from tourmart.plans.quality.jobs import (
    harmonize_categories,
    harmonize_guest_forms,
    harmonize_tables,
)
from tourmart.plans.quality.spellings import CATEGORY_COLUMNS, relabel
from tourmart.plans.reports.jobs import tourists_by_gender

# The test data mixes real countries with fictional ones that are not in any vocabulary.
KNOWN_COUNTRIES = ["México", "Costa Rica", "Nigeria", "Zambia"]
OTHER_COUNTRIES = ["Costa Brumá", "Valdoria", "Valdesia", "Orla, República de"]
RARE_COUNTRIES = {
    " MEXICO": ("México", "vocabulary"),
    "Me\u0301xico": ("México", "vocabulary"),
    "costa-rica": ("Costa Rica", "vocabulary"),
    "C.R.": ("Costa Rica", "vocabulary"),
    "Méx.": ("México", "vocabulary"),
    "Níger": ("Níger", "vocabulary"),
    "Gambia": ("Gambia", "vocabulary"),
    "Spain": ("España", "vocabulary"),
    "UK": ("Reino Unido", "vocabulary"),
    **dict.fromkeys(
        ["EEUU", "EE. UU.", "USA", "US", "Estados Unidos"],
        ("Estados Unidos", "vocabulary"),
    ),
    "orla, republica de": ("Orla, República de", "spelling"),
    "C.B.": ("C.B.", "abbreviation", "Costa Brumá"),
    "Mejico": ("Mejico", "typo", "México"),
    "Valdonia": ("Valdonia", "typo", "Valdoria"),
    "mexico,CR,Mexco": ("Costa Rica,Mexco,México", "typo", "Costa Rica,México"),
    "Vald": ("Vald", "spelling"),
    " ": (None, "blank"),
}


def labels(spark, folder):
    """Map each (category, spelling) to its label, rule and suggestion, if any."""
    rows = harmonize_categories(spark, folder).collect()
    return {
        row[:2]: (row.label, row.rule, *filter(None, [row.suggestion])) for row in rows
    }


def test_harmonize_categories_applies_each_rule(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        interests=[
            (country,)
            for country in [*(KNOWN_COUNTRIES + OTHER_COUNTRIES) * 50, *RARE_COUNTRIES]
        ],
        searches=[("f ", "Casada"), ("Mujer", "div."), ("MASCULINO", "union  libre")],
        bookings=[
            {"estado": "Anulada"},
            {"estado": "confirmda"},
            {"estado": "en disputa"},
        ],
    )
    assert labels(spark, folder) == {
        **{("pais", country): (country, "vocabulary") for country in KNOWN_COUNTRIES},
        **{("pais", country): (country, "spelling") for country in OTHER_COUNTRIES},
        **{("pais", spelling): label for spelling, label in RARE_COUNTRIES.items()},
        ("genero", "f "): ("Femenino", "vocabulary"),
        ("genero", "Mujer"): ("Femenino", "vocabulary"),
        ("genero", "MASCULINO"): ("Masculino", "vocabulary"),
        ("estadoCivil", "Casada"): ("casado", "vocabulary"),
        ("estadoCivil", "div."): ("divorciado", "abbreviation"),
        ("estadoCivil", "union  libre"): ("unión libre", "vocabulary"),
        ("estado", "Anulada"): ("cancelada", "vocabulary"),
        ("estado", "confirmda"): ("confirmada", "typo"),
        ("estado", "en disputa"): ("en disputa", "spelling"),
    }


def test_custom_aliases_override_defaults(spark, tmp_path):
    entries = [
        ("Valdoria", "VA"),
        ("Valdoria", "Valdonia"),
        ("valdoria", "Vd."),
        ("Valdonia", None),
    ]
    entries += [("Norlandía", "NO"), ("Nueva Orla", "NO"), (None, "Valdori")]
    aliases = [(1, "pais", *entry) for entry in entries] + [
        (2, "genero", "femenino", "dama")
    ]
    forms = [
        (1, "female", "va"),
        (2, "Dama", "Valdonia"),
        (3, "-", "NO"),
        (4, None, "vd"),
        (5, "m", "Valdori"),
    ]
    folder = write_tables(tmp_path, guest_forms=forms, category_aliases=aliases)
    expected = [
        ("femenino", "Valdoria"),
        ("femenino", "Valdonia"),
        (None, "NO"),
        (None, "Valdoria"),
    ]
    for apply_suggestions, country in ((False, "Valdori"), (True, "Valdoria")):
        result = harmonize_guest_forms(
            spark, folder, apply_suggestions=apply_suggestions
        )
        assert_same_rows(
            result.select("genero", "pais"), [*expected, ("Masculino", country)]
        )


def test_relabel_replaces_spellings_with_canonical_labels(spark, tmp_path):
    stored = [(1, "f", "Perú"), (2, "", "Perú"), (3, None, "PERU ")]
    label_mapping = harmonize_categories(spark, write_tables(tmp_path, tourists=stored))
    tourists = make_df(spark, "tourists", [*stored, (4, "f", "Chile")]).drop(
        "estadoCivil"
    )
    expected = [
        (1, "Femenino", "Perú"),
        (2, None, "Perú"),
        (3, None, "Perú"),
        (4, "Femenino", "Chile"),
    ]
    assert_same_rows(relabel(tourists, label_mapping, ["genero", "pais"]), expected)


def test_reports_run_on_harmonized_tables(spark, awkward_tables, tmp_path):
    label_mapping = harmonize_categories(spark, awkward_tables).dropna(subset=["label"])
    counts = harmonize_tables(spark, awkward_tables, str(tmp_path))
    assert_same_rows(counts, label_mapping.groupBy("category", "label").sum("total"))
    gender_counts = dict(tourists_by_gender(spark, str(tmp_path)).collect())
    assert gender_counts.keys() == {"Femenino", "Masculino", None}
    assert sum(gender_counts.values()) == len(load(awkward_tables, "tourists"))


def test_spelling_counts_match_non_null_source_values(spark, any_tables):
    stored = [
        (column, row[column])
        for name, columns in CATEGORY_COLUMNS.items()
        for row in load(any_tables, name)
        for column in columns
        if row[column] is not None
    ]
    rows = harmonize_categories(spark, any_tables).collect()
    assert sorted(
        (r.category, r.spelling) for r in rows for _ in range(r.total)
    ) == sorted(stored)
