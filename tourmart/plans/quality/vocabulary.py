"""The vocabulary of canonical labels, built from staff-maintained aliases and built-in defaults."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    mode,
    regexp_replace,
    translate,
    trim,
    when,
)

from tourmart.functions.text import folded
from tourmart.operators.joins import lookup_join
from tourmart.schemas import CANCELLED, COMPLETED, CONFIRMED, PENDING
from tourmart.sources.scratch import materialize

WORD_KEY_COLUMNS = ["category", "word"]

# The canonical labels of the closed categories, each with its synonyms and abbreviations.
CLOSED_CATEGORIES = {
    "genero": {
        "Femenino": ["f", "fem", "femenina", "mujer", "female", "woman"],
        "Masculino": ["m", "masc", "hombre", "varón", "male", "man"],
        "Otro": ["x", "otra", "no binario", "non-binary", "other"],
    },
    "estadoCivil": {
        "soltero": ["soltera", "soltero/a", "single"],
        "casado": ["casada", "casado/a", "married"],
        "unión libre": ["unión de hecho", "pareja de hecho", "conviviente"],
        "separado": ["separada", "separado/a", "separated"],
        "divorciado": ["divorciada", "divorciado/a", "divorced"],
        "viudo": ["viuda", "viudo/a", "widowed", "widow", "widower"],
    },
    "estado": {
        PENDING: ["en espera", "pending"],
        CONFIRMED: ["confirmado", "aceptada", "confirmed"],
        COMPLETED: ["completado", "finalizada", "completed"],
        CANCELLED: ["cancelado", "anulada", "cancelled", "canceled"],
    },
}

# Common country names other than the codes and official name, keyed by ISO code.
_COUNTRY_ALIASES = {
    "AE": ["EAU", "UAE"],
    "CZ": ["República Checa", "Czech Republic"],
    "GB": ["UK", "Gran Bretaña", "Great Britain"],
    "NL": ["Holanda", "Holland"],
    "US": [
        "EEUU",
        "EE. UU.",
        "EUA",
        "Estados Unidos de América",
        "United States of America",
    ],
}


def normalize_word(text: Column | str) -> Column:
    """Normalize case, strip accents and punctuation, and collapse whitespace."""
    return trim(
        regexp_replace(translate(folded(text), ".", ""), r"(?U)[\s\p{P}]+", " ")
    )


def build_vocabulary(
    spark: SparkSession, aliases: DataFrame | None = None
) -> DataFrame:
    """Map each ``category`` and ``word`` to its canonical label (``known``), or null if ambiguous.

    ``aliases`` has ``category``, ``label`` and ``alias``, and overrides both the default mappings
    and the default label spellings. A word that is itself a label always maps to that label.
    Entries without a category or a label are ignored.
    """
    defaults = _resolve_aliases(_default_aliases(spark))
    if aliases is None:
        return defaults
    overrides = materialize(_resolve_aliases(aliases), "aliases")
    renamed = defaults.withColumn("meant", normalize_word("known")).join(
        overrides.toDF("category", "meant", "preferred"), ["category", "meant"], "left"
    )
    fallbacks = renamed.select(*WORD_KEY_COLUMNS, coalesce("preferred", "known")).join(
        overrides, WORD_KEY_COLUMNS, "left_anti"
    )
    return overrides.union(fallbacks)


def _resolve_aliases(aliases: DataFrame) -> DataFrame:
    entries = aliases.select(
        "category",
        trim("label").alias("label"),
        normalize_word("label").alias("meant"),
        explode(array(normalize_word("label"), normalize_word("alias"))).alias("word"),
    ).filter(col("category").isNotNull() & (col("meant") != "") & (col("word") != ""))
    target = col("meant")
    self_match = F.max(when(target == col("word"), target))
    unique_match = when(F.min(target) == F.max(target), F.min(target))
    words = entries.groupBy(*WORD_KEY_COLUMNS).agg(
        coalesce(self_match, unique_match).alias("meant")
    )
    labels = entries.groupBy("category", "meant").agg(
        mode("label", True).alias("known")
    )
    return lookup_join(words, labels, ["category", "meant"], "left").select(
        *WORD_KEY_COLUMNS, "known"
    )


def _default_aliases(spark: SparkSession) -> DataFrame:
    """Return aliases for the closed categories and Java's ISO countries, labelled in Spanish."""
    locale = spark._jvm.java.util.Locale
    spanish = locale("es")
    english = locale("en")
    countries = {}
    for code in locale.getISOCountries():
        country = locale("", code)
        names = [code, country.getISO3Country(), country.getDisplayCountry(english)]
        countries[country.getDisplayCountry(spanish)] = names + _COUNTRY_ALIASES.get(
            code, []
        )
    entries = [
        {"category": category, "label": label, "alias": alias}
        for category, labels in (CLOSED_CATEGORIES | {"pais": countries}).items()
        for label, synonyms in labels.items()
        for alias in synonyms
    ]
    schema = "array<struct<category:string,label:string,alias:string>>"
    return spark.tvf.inline(from_json(lit(json.dumps(entries)), schema))
