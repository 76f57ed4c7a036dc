from foliomill.cli import main

main()
