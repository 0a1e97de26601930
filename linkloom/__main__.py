from linkloom.cli import main

raise SystemExit(main())
