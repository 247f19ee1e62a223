from bronzegate.cli import main

raise SystemExit(main())
