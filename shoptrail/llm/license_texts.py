"""Reference texts for licence detection: family names, standard passages and hard negatives."""

from __future__ import annotations

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


def _gnu_notice(name: str) -> str:
    return (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name}"
        " as published by the Free Software Foundation."
    )


# Common names of each licence family, and excerpts from its standard notice or text.
FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT License", "MIT licence", "Expat License", "SPDX-License-Identifier: MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files, to deal in the Software without restriction.",
        ),
    ),
    "Apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "Apache Software License",
        ),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD 3-Clause License",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted"
            " provided that the following conditions are met.",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License", "ISC licence", "SPDX-License-Identifier: ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
            " is hereby granted.",
        ),
    ),
    "GPL": LicenseFamily(
        (
            "GNU General Public License",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
        ),
        (_gnu_notice("GNU General Public License"),),
    ),
    "LGPL": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "LGPL",
            "LGPL-2.1",
            "LGPLv3",
        ),
        (_gnu_notice("GNU Lesser General Public License"),),
    ),
    "AGPL": LicenseFamily(
        ("GNU Affero General Public License", "AGPL", "AGPL-3.0", "AGPLv3"),
        (_gnu_notice("GNU Affero General Public License"),),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "CC-BY": LicenseFamily(
        ("CC BY", "CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution")
    ),
    "CC-BY-SA": LicenseFamily(
        ("CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike")
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-SA 3.0",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
        )
    ),
    "CC-BY-ND": LicenseFamily(
        ("CC BY-ND", "CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives")
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "Dedicated to the public domain.",
            "This work is in the public domain.",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved.",
            "Proprietary and confidential.",
            "No part of this publication may be reproduced without prior written permission.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
        ),
    ),
}

# Format strings for notices that name a licence.
NOTICE_FORMATS = (
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}, version 2 or later.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "Copyright (c) 2019 the authors. All rights reserved. Licensed under the {}.",
)

# Text that may precede a standard passage.
NOTICE_PREFIXES = (
    "",
    "Copyright 2021 Example Ltd.",
    "(c) 1998 the contributors.",
    "Notice:",
    "Terms and conditions.",
)

# Licences outside the families above, some fictitious. Used as training examples for the unknown class.
OTHER_LICENSES = (
    "Eclipse Public License",
    "Artistic License 2.0",
    "Open Government Licence",
    "Boost Software License, Version 1.0",
    "Open Font License",
    "Acme Community License, version 3",
    "General Research License 4.0",
)

# Ordinary sentences that share vocabulary with licence notices.
HARD_NEGATIVES = (
    "She renewed her driving license in 2019.",
    "He is a licensed electrician and a member of the public works board.",
    "The restaurant lost its licence to sell wine.",
    "The police noted the license plate.",
    "A fishing license costs little.",
    "Poets take some license with the truth.",
    "The pilot's license was suspended.",
    "The couple applied for a marriage license.",
    "The station holds a broadcasting licence.",
    "They studied at MIT and later taught there.",
    "The Apache web server was released long before version 2.0 of this program.",
    "An Apache helicopter flew over the base.",
    "The gnu is an antelope that the general public knows from the zoo.",
    "Mozilla released a new version of its browser.",
    "BSD systems ship source and binary packages.",
    "All seats are reserved, and all passengers have rights.",
    "Human rights apply to all people.",
    "Creative writing was banned in the House of Commons.",
    "The attribution of the painting is subject to debate.",
    "Please cc me on the copy of the file.",
    "The software is available free of charge, with documentation.",
    "You may not use this room without permission.",
    "Version 3.0 and version 4.0 were published under other terms and conditions.",
    "Copyright law is the subject of this publication.",
    "The domain is open to the public.",
    "This source code is distributed across the library and governed by its authors.",
)

# Stop words. N-grams made up only of these carry no signal and would match every English paragraph.
FUNCTION_WORDS = (
    "a an and any are as at be by can for from he her in is it its may me no not of on or she that the there they"
    " this to was were with you"
).split()
