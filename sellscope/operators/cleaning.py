"""Column cleaning, typing and row filters for the raw feeds.

Each operator is ``DataFrame -> DataFrame`` and made of native expressions,
so a chain of them stays in one whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellscope.functions.months import (
    month_key,
    month_start,
    parse_sell_in_month,
    parse_sell_out_date,
)
from sellscope.functions.numbers import (
    dot_decimal,
    is_blank_measure,
    is_dot_decimal,
    stripped_decimal,
    truncated_count,
)
from sellscope.functions.text import normalize_header_name

# Raw sell-in workbook headers and the working names they map to.
SELL_IN_HEADER_MAP = {
    "Calendario[Mês/Ano]": "month_text",
    "FATO[P.NF.OperacaoFini]": "operation",
    "FATO[P.NF.Operacao]": "operation",
    "FATO[P.NF.Ramo_Atividade]": "business_line",
    "Cliente[P.Cliente.Pais]": "country",
    "Cliente[P.Cliente.Regiao]": "region",
    "Cliente[P.Cliente.NomeFantasia]": "customer",
    "Cliente[P.Cliente.UF]": "state",
    "Produto[P.Produtos.LinhaProducao]": "production_line",
    "Produto[P.Produtos.Gramagem]": "pack_weight",
    "Produto[P.Produtos.MacroFormato]": "pack_format",
    "Produto[P.Produtos.Nome]": "product_name",
    "Produto[P.Produtos.Grupo]": "product_group",
    "Produto[P.Produtos.TpPro.Inteligente]": "product_type",
    "Cliente[P.Cliente.Municipio]": "city",
    "Hierarquia[P.Cliente.Canal_Hierarquia]": "channel",
    "Hierarquia[P.Cliente.GerenteRegional]": "regional_manager",
    "Hierarquia[P.Cliente.VendedorNome]": "salesperson",
    "Produto[Cod. Produto]": "sku",
    "[SumP_NF_ValTotal]": "amount",
    "[SumPeso_Liquido]": "net_weight",
    "[SumP_NF_Quantidade]": "quantity",
}

# Raw sell-out workbook headers and the working names they map to.
SELL_OUT_HEADER_MAP = {
    "Ano/Mês": "month_text",
    "Agente de Distribuição": "distributor",
    "UF PDV": "outlet_state",
    "Cidade PDV": "outlet_city",
    "Segmentação Mtrix": "segment",
    "Cód Produto (SKU)": "sku",
    "Nome Produto": "product_name",
    "Sell through valor": "amount",
    "Sell through unidade": "units",
    "Sell through cx": "boxes",
}


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip every column name and turn runs of CR, LF or tab into one space."""
    return df.toDF(*[normalize_header_name(c) for c in df.columns])


def conform_columns(df: DataFrame, mapping: Mapping[str, str], drop: Iterable[str] = ()) -> DataFrame:
    """Drop raw columns, then rename the ones the mapping names.

    Keys absent from the frame are ignored and unknown columns pass through.
    """
    drop = [c for c in drop if c in df.columns]
    out = df.drop(*drop) if drop else df
    present = {k: v for k, v in mapping.items() if k in out.columns}
    return out.withColumnsRenamed(present) if present else out


def parse_month_labels(df: DataFrame, col: str = "month_text", out: str = "month") -> DataFrame:
    """Add the month a sell-in label names (null when the label does not parse)."""
    return df.withColumn(out, parse_sell_in_month(F.col(col)))


def parse_dates_lenient(df: DataFrame, col: str = "month_text", out: str = "sale_date") -> DataFrame:
    """Add a sell-out date; unreadable text becomes null and the row is kept."""
    return df.withColumn(out, parse_sell_out_date(F.col(col)))


def parse_dates_strict(df: DataFrame, col: str = "month_text", out: str = "sale_date") -> DataFrame:
    """Add a sell-out date; non-missing text that does not parse fails the job.

    Only rows the query evaluates are checked; the quarantine jobs list such
    rows instead of failing.
    """
    from sellscope.functions.months import is_missing_text

    c = F.col(col)
    parsed = parse_sell_out_date(c)
    checked = F.when(
        parsed.isNull() & ~is_missing_text(c),
        F.raise_error(F.concat(F.lit("unreadable sell-out date: "), c)),
    ).otherwise(parsed)
    return df.withColumn(out, checked)


def add_month_key(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Bucket a date into its month: the month-start date and its ``yyyy-MM`` key."""
    d = F.col(date_col)
    return df.withColumns({"month": month_start(d), "month_key": month_key(month_start(d))})


def cast_measures(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Dot-decimal sell-in measures to decimal; '-', '' and null become null.

    Any other text fails the job (the quarantine job lists it instead).
    """
    updates = {}
    for name in cols:
        c = F.col(name)
        updates[name] = (
            F.when(is_blank_measure(c), F.lit(None))
            .when(is_dot_decimal(c), dot_decimal(c))
            .otherwise(F.raise_error(F.concat(F.lit(f"unreadable {name}: "), c)))
        )
    return df.withColumns(updates)


def coerce_counts(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Counts to long: fractions truncate toward zero, unreadable or null is 0."""
    return df.withColumns({c: truncated_count(F.col(c)) for c in cols})


def clean_amounts(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Sell-out value text to decimal after stripping currency and unit text.

    Thousands separators are not understood, so ``1.234,56`` becomes null and
    the row is later lost by :func:`keep_positive`.
    """
    return df.withColumns({c: stripped_decimal(F.col(c)) for c in cols})


def impute_category(
    df: DataFrame,
    col: str = "product_type",
    when_col: str = "production_line",
    equals: str = "MARSHMALLOW",
    value: str = "MARSH",
) -> DataFrame:
    """Fill a null or empty category where another column equals a value.

    A single space is not empty and is kept.
    """
    c = F.col(col)
    match = F.coalesce(F.col(when_col) == F.lit(equals), F.lit(False)) & (F.coalesce(c, F.lit("")) == F.lit(""))
    return df.withColumn(col, F.when(match, F.lit(value)).otherwise(c))


def keep_operation(df: DataFrame, col: str = "operation", value: str = "Venda") -> DataFrame:
    """Keep true sales: exact, case-sensitive match; null is dropped."""
    return df.filter(F.col(col) == F.lit(value))


def exclude_matching(df: DataFrame, col: str = "production_line", text: str = "promocionais") -> DataFrame:
    """Drop rows whose text contains ``text`` in any case; null is kept."""
    return df.filter(~is_matching(F.col(col), text))


def is_matching(c: Column, text: str) -> Column:
    """Case-insensitive containment test; null contains nothing."""
    return F.coalesce(F.lower(c).contains(text.lower()), F.lit(False))


def require_value(df: DataFrame, col: str = "amount") -> DataFrame:
    """Drop rows without a value; zero and negative values stay."""
    return df.filter(F.col(col).isNotNull())


def keep_positive(df: DataFrame, col: str = "amount") -> DataFrame:
    """Keep rows valued above 0, so null, zero and returns all go."""
    return df.filter(F.col(col) > F.lit(0))


def since_month(df: DataFrame, start: str = "2023-01-01", col: str = "month") -> DataFrame:
    """Inclusive lower bound on the month. Apply to each input before combining."""
    return df.filter(F.col(col) >= F.lit(start).cast("date"))
