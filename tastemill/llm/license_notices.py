"""Notice templates used to train the license classifier and to confirm its predictions.

Braces mark the license name. A paragraph must contain those words consecutively for a match to be
confirmed.
"""


def _notices_for_names(*names: str) -> tuple[str, ...]:
    """Return common one-line notices for each license name."""
    prefixes = ("Licensed", "Released", "Distributed", "This work is licensed")
    return tuple(f"{prefix} under {name}." for name in names for prefix in prefixes)


def _notices_for_tags(*tags: str) -> tuple[str, ...]:
    """Return common notices for each short license identifier."""
    prefixes = ("SPDX-License-Identifier:", "License:", "Licensed under")
    return tuple(f"{prefix} {{{tag}}}" for tag in tags for prefix in prefixes)


def _gnu_notices(name: str, tag: str) -> tuple[str, ...]:
    return (
        *_notices_for_names(f"the GNU {{{name}}}, version 3", f"the GNU {{{tag}}}"),
        *_notices_for_tags(tag, f"{tag}v2", f"{tag}v3"),
        f"You can redistribute it and/or modify it under the terms of the GNU {{{name}}}",
    )


def _creative_commons_notices(tag: str, name: str) -> tuple[str, ...]:
    full_name = f"a {{Creative Commons {name}}} 4.0 International License"
    return (
        *_notices_for_names(f"{{CC {tag}}} 4.0", full_name),
        *_notices_for_tags(f"CC-{tag}"),
    )


# Templates by license family: one-line notices, SPDX tags and the standard header's key sentence.
NOTICE_TEMPLATES = {
    "MIT": (
        *_notices_for_names("the {MIT} License"),
        *_notices_for_tags("MIT"),
        "Use of this source code is governed by an {MIT}-style license",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "Apache": (
        *_notices_for_names(
            "the {Apache} License, Version 2.0", "the {Apache} 2.0 License"
        ),
        *_notices_for_tags("Apache"),
    ),
    "BSD": (
        *_notices_for_names(
            "the {BSD} License",
            "the {BSD} 2-Clause License",
            "the {BSD} 3-Clause License",
        ),
        *_notices_for_tags("BSD"),
        "It is governed by a {BSD}-style license",
        "{Redistribution and use in source and binary forms}, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "ISC": (
        *_notices_for_names("the {ISC} License"),
        *_notices_for_tags("ISC"),
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
    ),
    "MPL": (
        *_notices_for_names("the {Mozilla Public License}"),
        *_notices_for_tags("MPL"),
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. 2.0.",
    ),
    "GPL": _gnu_notices("General Public License", "GPL"),
    "LGPL": _gnu_notices("Lesser General Public License", "LGPL"),
    "AGPL": _gnu_notices("Affero General Public License", "AGPL"),
    "CC-BY": _creative_commons_notices("BY", "Attribution"),
    "CC-BY-SA": _creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND": _creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC": _creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA": _creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND": _creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "public-domain": (
        *_notices_for_names("{CC0} 1.0 Universal"),
        *_notices_for_tags("CC0"),
        "This work is dedicated to the {public domain}.",
        "This is free and unencumbered software released into the {public domain}.",
    ),
    "proprietary": (
        "{All rights reserved}.",
        "{Alle Rechte vorbehalten}.",
        "{Tous droits réservés}.",
        "{Todos los derechos reservados}.",
        "No part of this publication {may be reproduced} without prior written permission.",
    ),
}

# This family grants no rights, so a nearby license grant takes precedence over it.
PROPRIETARY_LABEL = "proprietary"

# Maps the canonical spelling of a word in a license name to a regex matching its variants.
SPELLING_VARIANTS = {
    "license": "licence",
    "noncommercial": "non[- ]commercial",
    "sharealike": "share[- ]alike",
    "noderivatives": "no[- ]?deriv(?:atives?|s)",
}

# Sentences that share vocabulary with the templates but grant none of these licenses.
HARD_NEGATIVES = (
    *_notices_for_names(
        "the Example License, Version 2.0", "a special license", "a public license, v3"
    ),
    *_notices_for_tags("Custom", "other terms"),
    "Use of this source code is governed by a house-style license",
    "SPDX-License-Identifier: LicenseRef-Custom",
    "You can redistribute it and/or modify it under the terms of your contract.",
    "Anglers need a fishing license, which is granted free of charge to any person under 16.",
    "The suspect was released under the supervision of the court.",
    "The study was done at MIT and released to the general public.",
    "The Apache server runs on GNU and BSD systems, and so does the Mozilla browser.",
    "All seats are reserved, and all passengers have the same rights.",
    "The Commons debated the creative industries and the attribution of this work.",
    "Send a CC by 4 o'clock to the offices in NC, ND and SA.",
    "Universal rights are no lesser part of the public debate in this domain.",
)
