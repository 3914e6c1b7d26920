"""SQL expressions that normalise the labels used as grouping keys."""

# Trips with a null payment type are grouped with those labelled "Unknown".
PAYMENT_LABEL = "coalesce(payment_type, 'Unknown')"


def fold_case_and_accents(name: str) -> str:
    """Strip accents from a non-null name and convert it to lower case.

    Spark has no Unicode normalisation function, so this calls its bundled Java libraries.
    """
    decomposed = f"reflect('com.ibm.icu.text.Normalizer', 'decompose', {name}, false)"
    unaccented = rf"regexp_replace({decomposed}, r'\p{{Mn}}', '')"
    return f"reflect('org.apache.commons.lang3.StringUtils', 'toRootLowerCase', {unaccented})"


def normalize_name(name: str) -> str:
    """Apply :func:`fold_case_and_accents`, then collapse and trim whitespace; null if empty."""
    lowercased = fold_case_and_accents(f"coalesce({name}, '')")
    return rf"nullif(trim(regexp_replace({lowercased}, r'\s+', ' ')), '')"
