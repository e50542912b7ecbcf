"""Code values as stored by the marketplace. Case and whitespace are significant."""

PRODUCT = "Producto"
SERVICE = "Servicio"
ITEM_TYPES = (PRODUCT, SERVICE)

LISTING_ACTIVE = "Activa"
LISTING_STATUSES = (LISTING_ACTIVE, "Pausada", "Bloqueada", "Finalizada")

USED = "USADO"
ITEM_CONDITIONS = ("NUEVO", USED)

MODALITIES = ("Presencial", "Virtual")
PERMISSION_LEVELS = ("SuperAdmin", "Moderador", "Soporte")

OFFER_PENDING = "Pendiente"
OFFER_ACCEPTED = "Aceptada"
OFFER_REJECTED = "Rechazada"
OFFER_STATUSES = (OFFER_PENDING, OFFER_ACCEPTED, OFFER_REJECTED)

LOAN_REQUESTED = "Solicitado"
LOAN_ACTIVE = "Activo"
LOAN_RETURNED = "Devuelto"
LOAN_DELAYED = "Demorado"
LOAN_STATUSES = (LOAN_REQUESTED, LOAN_ACTIVE, LOAN_RETURNED, LOAN_DELAYED)

BARTER_PENDING = "Pendiente"
BARTER_STATUSES = (BARTER_PENDING, "Aceptado", "Rechazado")

SANCTION_ACTIVE = "Vigente"
SANCTION_STATUSES = (SANCTION_ACTIVE, "Pagada", "Expirada")
