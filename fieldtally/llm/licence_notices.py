"""Reference texts used to train the licence classifier and verify its predictions."""

# Standard notices, opening sentences of the public licence texts and common short forms, keyed by licence family.
TEMPLATES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "This project is available under the terms of the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction.',
        "SPDX-License-Identifier: MIT",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "Released under the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "CC-BY-SA": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ),
    "CC-BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International "
        "License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
    ),
    "CC-BY-ND": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
    ),
    "Public-Domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "Proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}

# Notice templates with a name placeholder, filled with arbitrary words to train the unknown-licence class.
UNKNOWN_LICENCE_FRAMES = (
    "Licensed under the {} License.",
    "Licensed under the {} License, Version 1.0.",
    "Licensed under {} 2.0.",
    "Released under the {} License.",
    "This work is licensed under the {} Public License, version 2.",
    "This project is available under the terms of the {} license.",
    "Use of this source code is governed by the {} license agreement.",
    "SPDX-License-Identifier: {}",
)

# Hard negatives: ordinary sentences that share vocabulary with the notices.
ORDINARY_SENTENCES = (
    "Researchers at MIT released a study of the general public.",
    "The Apache helicopter flew under the bridge.",
    "You can renew a driving license free of charge at any office.",
    "All seats are reserved for members of the foundation.",
    "The court ruled that human rights apply to any person without restriction.",
    "This program is one of the best in the library, and you can use it for any purpose.",
    "The work was published by the press in 2019 and is available in more than one version.",
    "Creative people met in the commons to share the terms of the project.",
    "Smoking is strictly prohibited in this part of the building.",
    "Copy the source files and modify the code as the documentation describes.",
    "The gnu is found in the international park, subject to the following conditions.",
    "A new version of the software is released each year, with or without a binary.",
    "The domain of this function is the set of all numbers that can be written in that form.",
    "Permission to land was granted by the tower prior to the storm.",
)
