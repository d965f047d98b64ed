"""Names the ledger looks things up by.

Movement-type, rule and catalog names are keys in the feed and the catalogs, so
their spelling, case and accents are kept exactly as the issuer's data uses them.
"""

from __future__ import annotations

# Movement types a feed record may carry (the closing-charge types are not).
PURCHASE = "Compra"
ATM_WITHDRAWAL = "Retiro en ATM"
BRANCH_WITHDRAWAL = "Retiro en Ventana"
ATM_PAYMENT = "Pago en ATM"
BRANCH_PAYMENT = "Pago en Ventana"
ONLINE_PAYMENT = "Pago en Línea"
LOSS_REISSUE = "Recuperacion por Perdida"
THEFT_REISSUE = "Recuperacion por Robo"
RENEWAL_REISSUE = "Renovacion de TF"

FEED_MOVEMENT_TYPES = [
    PURCHASE, ATM_WITHDRAWAL, BRANCH_WITHDRAWAL, ATM_PAYMENT, BRANCH_PAYMENT,
    ONLINE_PAYMENT, LOSS_REISSUE, THEFT_REISSUE, RENEWAL_REISSUE,
]
PAYMENT_TYPES = [ATM_PAYMENT, BRANCH_PAYMENT, ONLINE_PAYMENT]
REISSUE_TYPES = [LOSS_REISSUE, THEFT_REISSUE, RENEWAL_REISSUE]
REPLACEMENT_TYPES = [LOSS_REISSUE, THEFT_REISSUE]

# Action that lowers a balance; every other action raises it.
CREDIT_ACTION = "Credito"

# Closing-charge movement types.
CURRENT_INTEREST_CHARGE = "Intereses Corrientes sobre Saldo"
PENALTY_INTEREST_CHARGE = "Intereses Moratorios Pago no Realizado"
SERVICE_CHARGE = "Cargos por Servicio"
ATM_OVERUSE_CHARGE = "Cargos por Multa Exceso Uso ATM"
BRANCH_OVERUSE_CHARGE = "Cargos por Multa Exceso Uso Ventana"
CLOSING_REFERENCE = "Closing Account Statement"

# Rule kinds, and the value column each one fills.
KIND_AMOUNT = "Monto Monetario"
KIND_RATE = "Porcentaje"
KIND_OPERATIONS = "Cantidad de Operaciones"
KIND_DAYS = "Cantidad de Dias"

# Business rules per account type: (rule name, our column, value column).
RULES = [
    ("Tasa de interes corriente", "current_rate", "rate"),
    ("intereses moratorios", "penalty_rate", "rate"),
    ("Cantidad de dias para pago saldo de contado", "payment_days", "days"),
    ("Cantidad de opraciones en ATM", "atm_limit", "operations"),
    ("Cantidad de operacion en Ventanilla", "branch_limit", "operations"),
    ("Cargos Servicio Mensual CTM", "master_fee", "amount"),
    ("Cargos Servicio Mensual CTA", "additional_fee", "amount"),
    ("Cargo Seguro Contra Fraudes", "insurance_fee", "amount"),
    ("Multa exceso de operaciones ATM", "atm_overuse_fee", "amount"),
    ("Multa exceso de operaciones Ventanilla", "branch_overuse_fee", "amount"),
    ("Cargo renovacion de TF de CTM", "master_renewal_fee", "amount"),
    ("Cargo renovacion de TF de CTA", "additional_renewal_fee", "amount"),
    ("Reposicion de tarjeta de CTM", "master_replacement_fee", "amount"),
    ("Reposicion de tarjeta de CTA", "additional_replacement_fee", "amount"),
]
RULE_NAME = {column: name for name, column, _ in RULES}

# Catalog sections.
SECTION_DOCUMENT_TYPES = "TDI"
SECTION_ACCOUNT_TYPES = "TCTM"
SECTION_INVALIDATION_MOTIVES = "MIT"
SECTION_ADMINISTRATORS = "UA"
SECTION_RULE_KINDS = "TRN"
SECTION_INTEREST_TYPES = "TMTI"

# User roles.
ROLE_ADMIN = "Administrador"
ROLE_HOLDER = "Targeta Habiente"

# Reasons a feed record is set aside, in the order they are tested.
BAD_VALUE = "bad_value"
UNKNOWN_TYPE = "unknown_type"
UNKNOWN_RULE = "unknown_rule"
UNKNOWN_HOLDER = "unknown_holder"
UNKNOWN_ACCOUNT = "unknown_account"
UNKNOWN_CARD = "unknown_card"
DUPLICATE_KEY = "duplicate_key"
LATE = "late"

# Report names in request logs and the action each is logged under.
REPORT_ACTIONS = {
    "visible_cards": "Get Physical cards",
    "sub_account_statements": "Get subaccount statements",
    "card_movements": "Get Additional Account Movements",
    "master_account_movements": "Get Master Account Movements",
}
