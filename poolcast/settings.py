"""Defaults of the pool. Every job takes these as overridable parameters."""

from __future__ import annotations

# Form tab that holds the group-stage picks; it defines the roster.
GROUP_TAB = "Respuestas de formulario 1"
# Knockout form tabs, in tournament order.
KNOCKOUT_TABS = ("LAST_32", "LAST_16", "QFS", "SFs", "Final_TP")

# Pick vocabulary of the forms (Spanish) and of the stored English translation.
PENDING = "Pendiente"
DRAW_ES = "Empate"
DRAW_EN = "Draw"

# Whole-cell spelling fixes applied to the group tab's picks: wrong -> right.
GROUP_PICK_FIXES = {"Islas Berdanas": "Islas Verdanas"}

# Feed result codes.
HOME_TEAM = "HOME_TEAM"
AWAY_TEAM = "AWAY_TEAM"
DRAW = "DRAW"
FINISHED = "FINISHED"
PENALTY_SHOOTOUT = "PENALTY_SHOOTOUT"

# Pick codes of the matrices: home win, away win, draw.
CODE_HOME = "L"
CODE_AWAY = "V"
CODE_DRAW = "E"

# Display settings of the explorer and matrices.
DISPLAY_TZ = "America/Mexico_City"
KICKOFF_FORMAT = "yyyy-MM-dd  |  HH:mm"
GROUP_PHASE_SIZE = 72
PHASE_GROUP = "Grupos"
PHASE_KNOCKOUT = "Partidos de Eliminación"
GROUP_LAST_MATCH = "J6"
KNOCKOUT_FIRST_MATCH = "DF1"

# Form timestamps: day-first wall time at a fixed offset from UTC.
FORM_TS_FORMAT = "dd/MM/yyyy HH:mm:ss"
FORM_UTC_OFFSET = "-06:00"

# The shared account the organizer uses to enter picks for others.
ORGANIZER_EMAIL = "quiniela.admin@example.org"

# Declared widths of the stored string columns (characters).
TEAM_ID_LEN = 5
MATCH_ID_LEN = 4
RESULT_LEN = 20
TEXT_LEN = 50
