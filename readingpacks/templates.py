"""Text and markup templates for a pack. Each ``<<name>>`` is a field placeholder; the defaults produce LaTeX."""

from dataclasses import dataclass


@dataclass(frozen=True)
class BlockTemplate:
    """Templates for rendering a single contribution.

    Attributes:
        heading: Header. Placeholders: ``title``, ``postcode``, ``published_day``, ``reference``, ``reading_label``.
        free_text, yes_no: A single answer of that type. Placeholders: ``question``, ``answer``.
        follow_up: An answer that continues the previous one. Placeholder: ``answer``.
        unanswered: Fallback text for a contribution with no answers.
    """

    heading: str = (
        "\\section{<<title>>}\n"
        "\\notice{<<postcode>>}{\\detokenize{<<published_day>>}}{\\detokenize{<<reference>>}}{<<reading_label>>}\n"
    )
    free_text: str = "\n\\question{<<question>>}\n\n\\reponse{<<answer>>}\n"
    yes_no: str = "\n\\question{<<question>>} \\reponse{<<answer>>}\n"
    follow_up: str = "\n\\reponse{<<answer>>}\n"
    unanswered: str = "\n\\question{Ce formulaire a été envoyé sans réponse.}\n"


_DEFAULT_OPENING = r"""\documentclass[11pt,oneside]{report}
\usepackage[a4paper,margin=2.2cm]{geometry}
\usepackage[french]{babel}
\usepackage{parskip}
\newcommand{\notice}[4]{{\small Code postal #1, le #2, numéro #3, #4 min de lecture\par}}
\newcommand{\question}[1]{{\itshape #1}}
\newcommand{\reponse}[1]{{\upshape #1}}
\begin{document}
\begin{titlepage}
\centering
{\Huge Cahier de lecture\par}
\vspace{3cm}
{\Large <<addressee>>\par}
\vfill
<<facts>>

Ces contributions ont été tirées au sort. Leurs auteurs ne forment pas un échantillon de la population.
\end{titlepage}
\tableofcontents
"""


@dataclass(frozen=True)
class PackTemplate:
    """Templates for rendering a complete pack.

    Attributes:
        opening: Everything before the first chapter. Placeholders: ``addressee``, ``facts``.
        recipient: Addressee line for a representative. Placeholders: ``honorific``, ``first_name``, ``last_name``.
        postcode, department: Addressee line for an area. Placeholders: ``code``, ``label``.
        authors, ranks, meetings: Statistics for a representative, each omitted if there is nothing to report.
            Placeholders, respectively: ``n_authors``; ``dept_label`` and ``national_label``; ``meeting_label``.
        chapter: Chapter heading. Placeholder: ``theme_label``.
        block: Templates for each contribution.
        closing: Everything after the last chapter. Placeholder: ``reading_hours``.
    """

    opening: str = _DEFAULT_OPENING
    recipient: str = "À l'attention de <<honorific>> <<first_name>> <<last_name>>"
    postcode: str = "Code postal <<code>>\\par <<label>>"
    department: str = "Département : <<label>>"
    authors: str = "Participants dans votre circonscription : <<n_authors>>."
    ranks: str = (
        "Elle est <<dept_label>> de son département et <<national_label>> du pays."
    )
    meetings: str = "Comptes rendus locaux : <<meeting_label>>."
    chapter: str = "\\chapter{<<theme_label>>}\n"
    block: BlockTemplate = BlockTemplate()
    closing: str = (
        "\\vfill\nHeures de lecture à prévoir, au minimum : <<reading_hours>>.\n\\end{document}"
    )


DEFAULT_TEMPLATE = PackTemplate()
