"""Licence families and the public licence text used for training and template matching."""

from __future__ import annotations

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    """A licence family's common ``names``, SPDX ``identifiers`` and sentences from its ``notices``."""

    names: tuple[str, ...]
    identifiers: tuple[str, ...]
    notices: tuple[str, ...] = ()

    @property
    def tags(self) -> list[str]:
        return [
            f"SPDX-License-Identifier: {identifier}" for identifier in self.identifiers
        ]

    @property
    def templates(self) -> list[str]:
        """Reference texts, one of which a paragraph must match for a prediction to be confirmed."""
        return [*self.names, *self.tags, *self.notices]

    @property
    def statements(self) -> list[str]:
        """Positive training examples for the classifier."""
        return [
            *(grant.format(name) for name in self.names for grant in GRANT_TEMPLATES),
            *self.tags,
            *self.notices,
        ]


# Common phrasings of a licence grant, with a placeholder for the licence name.
GRANT_TEMPLATES = (
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This software is distributed under the terms of the {}.",
    "Content is available under a {} unless otherwise noted.",
)

FAMILIES = {
    "mit": LicenceFamily(
        ("MIT License", "MIT Licence", "Expat License"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
            "Licensed under MIT.",
        ),
    ),
    "bsd": LicenceFamily(
        (
            "BSD License",
            "BSD 2-Clause License",
            "BSD 3-Clause License",
            "BSD-style license",
        ),
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and "
            "the following disclaimer.",
        ),
    ),
    "isc": LicenceFamily(
        ("ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted",
        ),
    ),
    "apache": LicenceFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache 2.0",
            "Apache Software License",
        ),
        ("Apache-2.0",),
        (
            "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
            "compliance with the License.",
        ),
    ),
    "mpl": LicenceFamily(
        ("Mozilla Public License", "Mozilla Public License, version 2.0", "MPL 2.0"),
        ("MPL-2.0",),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "epl": LicenceFamily(
        ("Eclipse Public License", "EPL 2.0"),
        ("EPL-1.0", "EPL-2.0"),
        (
            "This program and the accompanying materials are made available under the terms of the Eclipse Public "
            "License 2.0",
        ),
    ),
    "gpl": LicenceFamily(
        (
            "GNU General Public License",
            "GNU General Public License, version 3",
            "GNU GPL",
            "GPL version 2",
            "GPL v3",
        ),
        ("GPL-2.0", "GPL-3.0"),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation",
        ),
    ),
    "lgpl": LicenceFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL version 3",
        ),
        ("LGPL-2.1", "LGPL-3.0"),
        (
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
            "Lesser General Public License as published by the Free Software Foundation",
        ),
    ),
    "agpl": LicenceFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL version 3"),
        ("AGPL-3.0",),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "Affero General Public License as published by the Free Software Foundation",
        ),
    ),
    "cc-by": LicenceFamily(
        (
            "CC BY 4.0",
            "CC BY 3.0",
            "CC BY license",
            "Creative Commons Attribution 4.0 International License",
        ),
        ("CC-BY-4.0",),
        ("Creative Commons Attribution License",),
    ),
    "cc-by-sa": LicenceFamily(
        (
            "CC BY-SA",
            "CC BY-SA 4.0",
            "CC BY-SA 3.0",
            "Creative Commons Attribution-ShareAlike",
        ),
        ("CC-BY-SA-4.0",),
        ("Creative Commons Attribution-ShareAlike 4.0 International License",),
    ),
    "cc-by-nd": LicenceFamily(
        ("CC BY-ND", "CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives"),
        ("CC-BY-ND-4.0",),
        ("Creative Commons Attribution-NoDerivatives 4.0 International License",),
    ),
    "cc-by-nc": LicenceFamily(
        (
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-SA 3.0",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
        ),
        ("CC-BY-NC-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0"),
        (
            "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
            "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        ),
    ),
    "public-domain": LicenceFamily(
        ("CC0 1.0", "CC0 Public Domain Dedication", "Creative Commons Zero"),
        ("CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
            "This work is in the public domain.",
        ),
    ),
    "proprietary": LicenceFamily(
        (),
        (),
        (
            "All rights reserved.",
            "Copyright 2020 by the authors. All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
}

# Synthetic sentences that share vocabulary with the licences above but do not declare any of them.
HARD_NEGATIVES = (
    *(
        grant.format(name)
        for name in ("Harbour Public License", "Acme License, version 2.0")
        for grant in GRANT_TEMPLATES
    ),
    "The pub is licensed under the local alcohol act.",
    "The prisoner was released under the terms of an amnesty.",
    "You need a license to fish here, and a copy of it must be shown.",
    "They studied at MIT and wrote software for the general public.",
    "Wir fahren mit dem Zug.",
    "The Apache helicopter, version 2, was released in the spring.",
    "A gnu is a kind of antelope.",
    "All seats are reserved, and all people have rights.",
    "The commons were a creative and public space.",
    "Permission to land is hereby granted.",
    "This work is free of charge for any person.",
    "The program is available in the public library.",
    "Version 3.0 of the source code was distributed with the documentation.",
    "Send it by mail and cc the office by 4.",
)
