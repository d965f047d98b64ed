"""Builders of small, hand-checked feeds and catalogs for the tests.

Every value here is made up for the tests.  ``seq`` follows the feed's own
numbering: day index, then record kind, then position, so that ``(op_date,
seq)`` orders records the way a day's blocks are applied.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cardledger.schemas import TABLE_SCHEMAS
from cardledger.sources.tables import Tables

D = dt.date
KIND_OFFSET = {"holder": 0, "master": 1, "additional": 2, "card": 3, "movement": 4}
EPOCH = D(2023, 1, 1)

RULE_TABLE = {
    # rule name: (kind, Oro, Platino, Corporativo)
    "Tasa de interes corriente": ("Porcentaje", 3, 2.5, 2),
    "intereses moratorios": ("Porcentaje", 6, 5, 4),
    "Cantidad de dias para pago saldo de contado": ("Cantidad de Dias", 15, 18, 20),
    "Cantidad de opraciones en ATM": ("Cantidad de Operaciones", 1, 2, 3),
    "Cantidad de operacion en Ventanilla": ("Cantidad de Operaciones", 1, 2, 2),
    "Cargos Servicio Mensual CTM": ("Monto Monetario", 10, 15, 20),
    "Cargos Servicio Mensual CTA": ("Monto Monetario", 4, 5, 6),
    "Cargo Seguro Contra Fraudes": ("Monto Monetario", 2, 3, 4),
    "Multa exceso de operaciones ATM": ("Monto Monetario", 7, 6, 5),
    "Multa exceso de operaciones Ventanilla": ("Monto Monetario", 9, 8, 7),
    "Cargo renovacion de TF de CTM": ("Monto Monetario", 12, 14, 16),
    "Cargo renovacion de TF de CTA": ("Monto Monetario", 6, 7, 8),
    "Reposicion de tarjeta de CTM": ("Monto Monetario", 20, 22, 24),
    "Reposicion de tarjeta de CTA": ("Monto Monetario", 11, 12, 13),
}

MOVEMENT_KINDS = [
    ("Compra", "Debito", "NO", "NO"),
    ("Retiro en ATM", "Debito", "SI", "NO"),
    ("Retiro en Ventana", "Debito", "NO", "SI"),
    ("Pago en ATM", "Credito", "SI", "NO"),
    ("Pago en Ventana", "Credito", "NO", "SI"),
    ("Pago en Línea", "Credito", "NO", "NO"),
    ("Recuperacion por Perdida", "Debito", "NO", "NO"),
    ("Recuperacion por Robo", "Debito", "NO", "NO"),
    ("Renovacion de TF", "Debito", "NO", "NO"),
    ("Intereses Corrientes sobre Saldo", "Debito", "NO", "NO"),
    ("Intereses Moratorios Pago no Realizado", "Debito", "NO", "NO"),
    ("Cargos por Servicio", "Debito", "NO", "NO"),
    ("Cargos por Multa Exceso Uso ATM", "Debito", "NO", "NO"),
    ("Cargos por Multa Exceso Uso Ventana", "Debito", "NO", "NO"),
]

CATALOG = [
    ("TDI", "Cedula", "9-9999-9999", None), ("TDI", "Pasaporte", "AA9999999999", None),
    ("TCTM", "Oro", None, None), ("TCTM", "Platino", None, None),
    ("TCTM", "Corporativo", None, None),
    ("MIT", "Recuperacion por Perdida", None, None), ("MIT", "Recuperacion por Robo", None, None),
    ("MIT", "Renovacion de TF", None, None),
    ("UA", "admin", None, None),
    ("TRN", "Monto Monetario", None, None), ("TRN", "Porcentaje", None, None),
    ("TRN", "Cantidad de Operaciones", None, None), ("TRN", "Cantidad de Dias", None, None),
    ("TMTI", "Debito Interes Diario", None, "Suma"),
    ("TMTI", "Credito por Redencion", None, "Resta"),
]


class FeedBuilder:
    """Collects feed records day by day and numbers them like the real feed."""

    def __init__(self):
        self.rows = {k: [] for k in KIND_OFFSET}
        self.positions = {}

    def _tail(self, kind: str, day: dt.date, source_day: dt.date | None = None):
        key = (day, kind)
        pos = self.positions.get(key, 0)
        self.positions[key] = pos + 1
        seq = (day - EPOCH).days * 100_000_000 + KIND_OFFSET[kind] * 10_000_000 + pos
        fday = source_day or day
        return (day, seq, f"ops/{fday.isoformat()}/ops-{fday.isoformat()}-00.xml")

    def holder(self, day, document, name="Holder", username=None, document_type="Cedula",
               source_day=None):
        self.rows["holder"].append((document, document_type, name, username,
                                    *self._tail("holder", day, source_day)))
        return self

    def master(self, day, code, holder, account_type="Oro", limit="5000", source_day=None):
        amount = None if limit is None else Decimal(limit)
        self.rows["master"].append((code, account_type, amount, holder,
                                    *self._tail("master", day, source_day)))
        return self

    def additional(self, day, code, master, holder, source_day=None):
        self.rows["additional"].append((code, master, holder,
                                        *self._tail("additional", day, source_day)))
        return self

    def card(self, day, code, account, expiry="1/2030", source_day=None):
        self.rows["card"].append((code, account, expiry, *self._tail("card", day, source_day)))
        return self

    def movement(self, day, card, movement_type, amount, new_card=None, description="shop",
                 reference="r", movement_date=None, source_day=None):
        value = None if amount is None else Decimal(str(amount))
        self.rows["movement"].append((movement_type, card, movement_date or day, value,
                                      description, reference, new_card,
                                      *self._tail("movement", day, source_day)))
        return self

    def tables(self, spark, requests=None) -> Tables:
        def frame(name, rows):
            return spark.createDataFrame(rows, TABLE_SCHEMAS[name])
        rules = [(name, atype, kind, float(value))
                 for name, (kind, *values) in RULE_TABLE.items()
                 for atype, value in zip(("Oro", "Platino", "Corporativo"), values)]
        return Tables(
            holder_events=frame("holder_events", self.rows["holder"]),
            master_events=frame("master_events", self.rows["master"]),
            additional_events=frame("additional_events", self.rows["additional"]),
            card_events=frame("card_events", self.rows["card"]),
            movement_events=frame("movement_events", self.rows["movement"]),
            catalog_entries=frame("catalog_entries", CATALOG),
            movement_kinds=frame("movement_kinds", MOVEMENT_KINDS),
            rule_values=frame("rule_values", rules),
            report_requests=frame("report_requests", requests or []),
        )


def worked_example() -> FeedBuilder:
    """One master with one additional account over two cycles, checked by hand."""
    b = FeedBuilder()
    b.holder(D(2023, 1, 1), "1", "Holder One", "u1").holder(D(2023, 1, 1), "2", "Holder Two", "u2")
    b.master(D(2023, 1, 1), 100, "1", "Oro", "5000")
    b.additional(D(2023, 1, 1), 101, 100, "2")
    b.card(D(2023, 1, 1), "M1", 100, "1/2025").card(D(2023, 1, 1), "A1", 101, "12/2024")
    b.movement(D(2023, 1, 1), "M1", "Compra", 1000)
    b.movement(D(2023, 1, 11), "A1", "Retiro en ATM", 200)
    b.movement(D(2023, 1, 11), "A1", "Retiro en ATM", 100)
    b.movement(D(2023, 1, 21), "A1", "Recuperacion por Robo", 0, new_card="A2",
               description="Recuperacion por Robo")
    b.movement(D(2023, 1, 22), "A1", "Compra", 50)
    b.movement(D(2023, 2, 10), "M1", "Pago en Línea", 100)
    b.movement(D(2023, 2, 20), "M1", "Pago en Ventana", 300)
    return b
