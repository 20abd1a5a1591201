"""Column expressions for zone names, industry codes and permit flags.

Every function takes and returns a ``Column`` so the work stays inside
Spark's generated code; nothing here runs Python per row.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts; names are stripped of exactly these.
_PY_WHITESPACE = "".join(chr(i) for i in range(sys.maxunicode + 1) if chr(i).isspace())


@lru_cache(maxsize=1)
def _ascii_fold_table() -> tuple[str, str]:
    """Pairs (char, ASCII base) for every character whose canonical
    decomposition keeps exactly one ASCII character, e.g. 'Ã' -> 'A'.

    The table is derived from the Unicode database, so it follows NFD
    exactly; characters with no ASCII part are removed afterwards.
    """
    src, dst = [], []
    for i in range(128, sys.maxunicode + 1):
        ch = chr(i)
        kept = [c for c in unicodedata.normalize("NFD", ch) if ord(c) < 128]
        if len(kept) == 1:
            src.append(ch)
            dst.append(kept[0])
    return "".join(src), "".join(dst)


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces...)."""
    return F.btrim(col, F.lit(_PY_WHITESPACE))


def normalize_name(col: Column) -> Column:
    """Matching key of a place name.

    null -> '', strip white space, upper-case, canonical decomposition and
    removal of every non-ASCII character. Inner spaces and punctuation stay.
    The result is idempotent and insensitive to case and accents.
    """
    src, dst = _ascii_fold_table()
    upper = F.upper(strip_unicode(F.coalesce(col, F.lit(""))))
    folded = F.translate(upper, src, dst)
    return F.regexp_replace(folded, "[^\\x00-\\x7F]", "")


def display_name(col: Column) -> Column:
    """Title case as Python's ``str.title`` does for ASCII names: a letter is
    upper-cased when it starts the string or follows a non-letter."""
    pieces = F.split(F.lower(col), "(?<=[^A-Za-z])", -1)
    return F.array_join(F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substr(p, F.lit(2)))), "")


# Industry division (first two digits of the code) and its sector label.
SECTOR_LABELS: dict[str, str] = {
    "01": "Agricultura", "05": "Mineração", "10": "Alimentos",
    "13": "Têxtil", "19": "Combustíveis", "22": "Borracha/Plástico",
    "25": "Metal", "26": "Eletrônicos", "28": "Máquinas",
    "33": "Manutenção", "35": "Energia", "36": "Saneamento",
    "41": "Construção", "45": "Veículos", "46": "Comércio Atacado",
    "47": "Comércio Varejo", "49": "Transporte Terrestre",
    "52": "Armazenagem", "55": "Hospedagem", "56": "Alimentação",
    "58": "Editoras", "61": "Telecomunicações", "62": "TI/Software",
    "64": "Financeiro", "68": "Imobiliário", "69": "Jurídico",
    "70": "Consultoria", "71": "Arquitetura/Eng.", "72": "P&D",
    "73": "Publicidade", "74": "Design", "75": "Veterinário",
    "77": "Locação", "78": "RH/Seleção", "79": "Turismo",
    "80": "Segurança", "81": "Facilities", "82": "Apoio Administrativo",
    "84": "Administração Pública", "85": "Educação",
    "86": "Saúde", "87": "Assistência Social", "90": "Artes/Cultura",
    "93": "Esporte/Lazer", "95": "Reparação", "96": "Serviços Pessoais",
}
# Label of a division missing from the table: this prefix and the code.
UNKNOWN_SECTOR_PREFIX = "Setor "
# Label of the remainder row in a top-k share breakdown.
OTHERS_LABEL = "Outros"


def sector_division(code: Column) -> Column:
    """First two characters of the industry code; a null code is ''."""
    return F.substring(F.coalesce(code, F.lit("")), 1, 2)


def sector_label(sector: Column, labels: dict[str, str] | None = None,
                 prefix: str = UNKNOWN_SECTOR_PREFIX) -> Column:
    """Label of a division, else ``prefix + division``."""
    table = SECTOR_LABELS if labels is None else labels
    mapping = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, sector), F.concat(F.lit(prefix), sector))


# Permit flag values that mean "has a permit", compared after trim and upper-case.
PERMIT_YES = ("S", "SIM", "1", "Y", "YES")


def permit_is_yes(flag: Column, accepted: tuple[str, ...] = PERMIT_YES) -> Column:
    """True when the trimmed, upper-cased flag is an accepted yes; null is false."""
    return F.coalesce(F.upper(strip_unicode(flag)).isin(*accepted), F.lit(False))
